"""Find near duplicates with MinHash signatures, and group them.

1. A text's set of word n-grams is hashed once (one permutation): the hash range is cut into bins and the
   smallest hash of each bin is kept.  An empty bin takes the value of a bin drawn at random for it (optimal
   densification), so short texts have whole signatures too.
2. Texts with equal sets form a class; classes are what is compared.
3. Bands of the signature name buckets.  The members of a bucket form a star: each is a candidate with the leader
   only, so there are no more pairs than members.  The member that meets most others in its buckets leads.  A pair
   links if the whole sets are similar enough.
4. Buckets that still hold several components are settled exactly.  Two similar sets share one of their rarest n-grams,
   so those name new, much smaller buckets for the sets that are left.  After another star, all members of different
   components are candidates, unless a short sketch of their sets proves that they differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.common import read_columns
from tunelens.llm.components import connected_components
from tunelens.llm.ngram_join import fingerprint
from tunelens.llm.shingles import mix, shingle_sets
from tunelens.llm.token_counts import portions
from tunelens.session import freeze

#: Bands of a signature and values in each.  A pair of similarity 0.85 misses all bands once in two million cases.
BANDS, ROWS = 25, 5
#: Members of a bucket or of a leader that one task compares with others.
COMPARED = 1000
#: Bits of the sketch of a set.
SKETCH = 512


def signatures(sets: list[np.ndarray], bins: int = BANDS * ROWS) -> np.ndarray:
    """Signature of each non-empty sorted set of 64-bit hashes: a row of ``bins`` values."""
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = owner * bins + ((grams >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    values, full = np.zeros(len(sets) * bins, np.uint64), np.zeros(len(sets) * bins, bool)
    values[place[first]], full[place[first]] = grams[first], True
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        at, attempt = empty % bins, attempt + 1
        drawn = empty - at + (mix((at + attempt * bins).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        found = full[drawn]
        values[empty[found]] = values[drawn[found]]
        empty = empty[~found]
    return values.reshape(len(sets), bins)


def buckets_of(sets: list[np.ndarray]) -> np.ndarray:
    """Names of the buckets of each non-empty set, one for each band."""
    bands = signatures(sets).reshape(len(sets), BANDS, ROWS)
    names = np.arange(BANDS, dtype=np.uint64)[None]
    for i in range(ROWS):
        names = mix(names + bands[:, :, i])
    return names.view(np.int64)


def signed_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, text_hash, n, fp, buckets) of each row (key, text_hash, text): size, identity and buckets of its n-gram set.

    A task gives the buckets of equal sets once, and none for a set that is too small to be similar to a different one.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            at = 0
            for texts in portions(batch.column(2).to_pylist()):
                sets = shingle_sets(texts, width)
                sizes, fps = np.fromiter(map(len, sets), np.int64, len(sets)), [fingerprint(s) for s in sets]
                able = 100 * sizes >= percent * (sizes + 1)
                new = [able[i] and fp not in seen and not seen.add(fp) for i, fp in enumerate(fps)]
                names = buckets_of([*compress(sets, new)]).ravel() if any(new) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts)), pa.array(sizes), pa.array(fps, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(new) * BANDS), pa.int32()), pa.array(names)),
                ], names=["key", "text_hash", "n", "fp", "buckets"])
                at += len(texts)

    return docs.mapInArrow(sign, f"key {docs.schema['key'].dataType.simpleString()}, text_hash long, n long, fp long, buckets array<long>")


def shared_buckets(signed: DataFrame) -> DataFrame:
    """(bucket, fp, met) of the sets that share a bucket with another; ``met`` adds up the members of all buckets of the set."""
    held = signed.select("fp", F.explode("buckets").alias("bucket"))
    several = held.groupBy("bucket").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high").select("bucket")
    held = freeze(held.join(several, "bucket").distinct(), "buckets")
    met = held.join(held.groupBy("bucket").count(), "bucket").groupBy("fp").agg(F.sum("count").alias("met"))
    return freeze(held.join(met, "fp"), "buckets")


def sketch(grams: np.ndarray) -> list[int]:
    """Bits of a set, each telling whether an odd number of its n-grams fall on it.

    Where the sketches of two sets differ, so do the sets: they never differ in more bits than in n-grams.
    """
    odd = np.bincount((grams % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def sets_of(docs: DataFrame, signed: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(fp, n, sketch, grams) of the ``wanted`` sets (fp), from the text of one row of each."""
    one = signed.join(wanted, "fp", "left_semi").groupBy("fp").agg(F.min(F.struct("text_hash", "key")).alias("row")).select("row.*")
    texts = docs.join(one, (docs["text_hash"] == one["text_hash"]) & docs["key"].eqNullSafe(one["key"]), "left_semi").select("text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in portions(batch.column(0).to_pylist()):
                sets = shingle_sets(run, width)
                yield pa.RecordBatch.from_arrays([
                    pa.array([fingerprint(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(sketch, sets), pa.list_(pa.int64())),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["fp", "n", "sketch", "grams"])

    # rows that repeat key and text give their set several times
    return texts.mapInArrow(build, "fp long, n long, sketch array<long>, grams array<long>").dropDuplicates(["fp"])


def join_in_parts(members: DataFrame, leaders: DataFrame, key: str) -> DataFrame:
    """Join on ``key``; where it has many members, those are dealt over several tasks and its leaders go to each."""
    parts = members.groupBy(key).agg(F.ceil(F.count("*") / COMPARED).alias("parts"))
    members = members.join(parts, key).withColumn("part", F.pmod(F.xxhash64("fp"), "parts")).drop("parts")
    leaders = leaders.join(parts, key).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    return members.join(leaders, [key, "part"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of a leader and a member whose whole sets are similar enough."""
    leaders = pairs.select("a").distinct().join(sets, F.col("a") == F.col("fp")).select("a", F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    members = pairs.join(sets, F.col("b") == F.col("fp")).select("a", "fp", "n", "grams")
    common = F.size(F.array_intersect("grams", "grams_a"))
    return (join_in_parts(members, leaders, "a")
            .where(100 * common >= percent * (F.col("n") + F.col("n_a") - common)).select("a", F.col("fp").alias("b")))


def still_apart(held: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``held`` (bucket, fp, met), with ``component``, in buckets of several components."""
    held = held.select("bucket", "fp", "met").join(found, held["fp"] == found["node"], "left")
    held = held.select("bucket", "fp", "met", F.coalesce("component", "fp").alias("component"))
    mixed = held.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return freeze(held.join(mixed.select("bucket"), "bucket"), "buckets")


def compare_members(held: DataFrame, sets: DataFrame, found: DataFrame | None, percent: int, star: bool) -> DataFrame:
    """Compare members of the buckets ``held`` (bucket, fp, met, component): all with one leader (``star``), or with each other.

    Returns all components (node, component) known by then.
    """
    held = held.join(sets.select("fp", "n", "sketch"), "fp")
    leading = held
    if star:
        place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("met"), "fp"))
        leading = held.withColumn("place", place).where("place = 1")
    leading = leading.select("bucket", F.col("fp").alias("a"), F.col("component").alias("own"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
    apart = sum((F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("sketch_a", F.lit(i)))) for i in range(SKETCH // 64)), F.lit(0))
    apart = F.greatest(apart, F.abs(F.col("n") - F.col("n_a")))
    pairs = join_in_parts(held, leading, "bucket").where(F.col("component") != F.col("own")).where((100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("n_a")))
    pairs = pairs.select("a", F.col("fp").alias("b")) if star else pairs.where("a < fp").select("a", F.col("fp").alias("b"))
    links = similar_pairs(freeze(pairs.distinct(), "pairs"), sets, percent)
    if found is not None:
        links = links.unionAll(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return freeze(connected_components(links), "components")


def rarest_shared(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, fp, met, component) of the sets in ``left``, in a bucket for each n-gram of which similar sets share at least one.

    N-grams that no other component holds come first in the order, then rare ones.  Of similar sets, ``percent`` of the n-grams
    are shared, so one of the first few is; a set whose first ones nobody shares has no partner.
    """
    grams = left.select("fp", "met", "component").distinct().join(sets, "fp").select("fp", "met", "component", "n", F.explode("grams").alias("gram"))
    across = grams.groupBy("gram").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    shared = grams.join(across, "gram").groupBy("fp", "met", "component", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("shared"))
    first = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1 - (F.col("n") - F.size("shared"))
    shared = shared.withColumn("first", first.cast("int")).where("first > 0")
    return freeze(shared.select(F.explode(F.slice("shared", 1, F.col("first"))["gram"]).alias("bucket"), "fp", "met", "component"), "buckets")


def star_components(held: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets in ``held`` (bucket, fp, met) that similar ones join."""
    found = compare_members(held.withColumn("component", F.col("fp")), sets, None, percent, star=True)
    held = rarest_shared(still_apart(held, found), sets, percent)
    found = compare_members(held, sets, found, percent, star=True)
    return compare_members(still_apart(held, found), sets, found, percent, star=False)


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", width: int = 3, percent: int = 85) -> DataFrame:
    """(key, n_shingles, component_id, kept) for each row: the group of near duplicates its text belongs to.

    Two documents link if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.
    ``component_id`` is the smallest key that links reach, its own included, and ``kept`` marks the document of that key.  A-Z
    are lower-cased.  A text with fewer words is one shingle; an empty, blank or null text has none and
    links with nothing.  Rows that repeat a key are documents of their own that happen to share its name.  A row with a null
    key belongs to the component of its text, which is null if no row there has a key, and is not kept.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    signed = freeze(signed_texts(docs, width, percent), "signatures")
    held = shared_buckets(signed)
    sets = freeze(sets_of(docs, signed, held.select("fp").distinct(), width), "candidate-sets")
    found = star_components(held, sets, percent)
    classes = signed.where("n > 0").groupBy("fp", "n").agg(F.min("key").alias("key"))
    named = classes.join(found, classes["fp"] == found["node"], "left").select("fp", "n", "key", F.coalesce("component", "fp").alias("component"))
    first = named.groupBy("component").agg(F.min("key").alias("component_id"))
    placed = named.join(first, "component").select("fp", "n", "component_id")
    grouped = signed.join(placed, ["fp", "n"], "left").withColumn("component_id", F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("component_id")))
    return grouped.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id",
                          F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every stored document."""
    return group_near_duplicates(read_columns(spark, data_dir, "documents", ["doc_id", "text"]))
