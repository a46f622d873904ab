"""Join documents whose word n-gram sets have a high Jaccard similarity.

Prefix filtering: if two sets are similar enough, then under any order of all n-grams each has
one of the other's n-grams among its first few.  Candidates must meet that condition under several
orders at once before their sets are compared.  The steps:

1. Documents with equal sets form a class; classes are what is joined.
2. Under one fixed order, a class with a partner has several of its first n-grams among the partner's first ones.
   Counting which first n-grams occur in other classes too settles most classes.  Only their hashes are shuffled for this.
3. The first n-gram of each class under several orders groups the rest.  Each class is compared with one leader
   of its group, not with all members, which joins up groups of close copies at linear cost.
4. Classes that still share enough n-grams with other components are joined in full: they are dealt into
   blocks, blocks with a common prefix n-gram meet, and there classes whose prefixes meet under all orders are
   compared.  No link between components is missed, and pairs are never rows of a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.common import read_columns
from tunelens.llm.components import connected_components
from tunelens.llm.shingles import mix, shingle_sets
from tunelens.llm.token_counts import portions
from tunelens.session import freeze, prefer_small_batches

#: n-grams compared by one task at a time, and gathered by a task before it sends them on.
GRAMS_TOGETHER, GRAMS_SENT = 2_000_000, 3_000_000
#: First n-grams that two similar sets must share, in percent of the smaller one (one more, so at least one).
SHARED_FIRST = 10
#: Seeds of the orders, and under how many of them a class must meet its leader.
ORDERS, MEETINGS = (1, 2, 3), 2
#: Classes in a block of the full join.
BLOCK = 1000


def fingerprint(grams: np.ndarray) -> int:
    """Identity of a set, as a signed number; 0 only for the empty set."""
    return int(mix(grams + np.uint64(len(grams))).sum(dtype=np.uint64).view(np.int64)) or int(len(grams) > 0)


def set_table(docs: DataFrame, width: int) -> DataFrame:
    """(key, unkeyed, n, fp) of each row (key, unkeyed, text): size and fingerprint of its n-gram set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for run in portions(batch.column(2).to_pylist()) for s in shingle_sets(run, width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([fingerprint(s) for s in sets], pa.int64())], names=["key", "unkeyed", "n", "fp"])

    prefer_small_batches(docs.sparkSession)
    return docs.mapInArrow(build, f"key {docs.schema['key'].dataType.simpleString()}, unkeyed long, n long, fp long")


def first_grams(grams: np.ndarray, percent: int) -> np.ndarray:
    """The smallest n-grams of a sorted set: as many as it may have alone, and those it must share.

    Of the smallest common n-grams of two similar sets, the k-th has at most k - 1 common ones before it, and those that its
    set has alone.  So both sets hold among their first ones as many common ones as the smaller set must share.
    """
    alone = len(grams) * (100 - percent) // 100
    return grams[:alone + 1 + len(grams) * SHARED_FIRST // 100]


def shared_counts(docs: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """(fp, shared): at least how many of a set's ``first_grams`` are among those of other sets too.

    N-grams are dealt into buckets by hash, packed.  One that several sets of a task hold is sent once, without
    its owners, so a passage of many documents does not fill a bucket.  The counts of each bucket are packed as
    well and added up by set.
    """

    def pack(fps: list[int], sets: list[np.ndarray]) -> Iterator[dict]:
        owners, sizes = np.array(fps, np.int64), np.fromiter(map(len, sets), np.int64, len(sets))
        grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(grams)
        ranked = grams[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        alone = new & np.append(new[1:], True)
        often = np.zeros(len(grams), bool)
        often[order[~alone]] = True
        found = np.bincount(owner[often], minlength=len(sets))
        yield {"bucket": fps[0] % buckets, "owners": owners[found > 0].tobytes(), "counts": found[found > 0].astype(np.uint32).tobytes(), "grams": b""}
        common = ranked[new & ~alone]
        grams = np.concatenate([common, grams[~often]])
        owner = np.concatenate([np.full(len(common), -1), owner[~often]])
        bucket = ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, grams, owner = bucket[order], grams[order].astype(np.uint32), owner[order]
        ends = np.flatnonzero(np.append(np.diff(bucket) != 0, True)) + 1
        for a, b in zip([0, *ends[:-1]], ends, strict=True):
            runs = np.flatnonzero(np.append(True, np.diff(owner[a:b]) != 0))
            who = owner[a:b][runs]
            yield {"bucket": int(bucket[a]), "owners": np.where(who < 0, 0, owners[who]).tobytes(),
                   "counts": np.diff(np.append(runs, b - a)).astype(np.uint32).tobytes(), "grams": grams[a:b].tobytes()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, fps, sets, held = set(), [], [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(list(pack(fps, sets)), schema)

        for batch in batches:
            for run in portions(batch.column(0).to_pylist()):
                for s in shingle_sets(run, width):
                    if len(s) and (fp := fingerprint(s)) not in seen:
                        seen.add(fp)
                        fps.append(fp)
                        sets.append(first_grams(s, percent))
                        held += len(sets[-1])
                if held >= GRAMS_SENT:
                    yield packed()
                    fps, sets, held = [], [], 0
        if sets:
            yield packed()

    def meet(sent: pd.DataFrame) -> pd.DataFrame:
        counted = sent[sent["grams"].str.len() == 0]
        sent = sent[sent["grams"].str.len() > 0]
        known = [np.frombuffer(b"".join(counted[c]), t) for c, t in (("owners", np.int64), ("counts", np.uint32))]
        fps, shared = [known[0]], [known[1]]
        if len(sent):
            owners, counts, grams = (np.frombuffer(b"".join(sent[c]), t) for c, t in (("owners", np.int64), ("counts", np.uint32), ("grams", np.uint32)))
            names, number = np.unique(owners, return_inverse=True)
            held = np.unique(grams.astype(np.uint64) << np.uint64(32) | np.repeat(number, counts).astype(np.uint64))
            gram, owner = held >> np.uint64(32), (held & np.uint64(0xFFFFFFFF)).astype(np.int64)
            same = gram[1:] == gram[:-1]
            found = np.bincount(owner[np.append(same, False) | np.append(False, same)], minlength=len(names))
            told = (found > 0) & (names != 0)
            fps.append(names[told])
            shared.append(found[told].astype(np.uint32))
        fps, shared = np.concatenate(fps), np.concatenate(shared)
        order = np.argsort(fps % buckets, kind="stable")
        parts, starts = np.unique((fps % buckets)[order], return_index=True)
        packed = [[x.tobytes() for x in np.split(c[order], starts[1:])] for c in (fps, shared)]
        return pd.DataFrame({"part": parts, "owners": packed[0][:len(parts)], "counts": packed[1][:len(parts)]})

    def add(told: pd.DataFrame) -> pd.DataFrame:
        owners, counts = (np.frombuffer(b"".join(told[c]), t) for c, t in (("owners", np.int64), ("counts", np.uint32)))
        fps, number = np.unique(owners, return_inverse=True)
        return pd.DataFrame({"fp": fps, "shared": np.bincount(number, counts, len(fps)).astype(np.int64)})

    schema = pa.schema([("bucket", pa.int64()), ("owners", pa.binary()), ("counts", pa.binary()), ("grams", pa.binary())])
    sent = docs.select("text").mapInArrow(send, "bucket long, owners binary, counts binary, grams binary")
    told = sent.groupBy("bucket").applyInPandas(meet, "part long, owners binary, counts binary")
    return told.groupBy("part").applyInPandas(add, "fp long, shared long")


def similar(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` elements with ``common`` of them shared are similar enough."""
    return 100 * common >= percent * (n + m - common)


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of fingerprints whose sets are similar enough."""
    one, other = (sets.select(F.col("fp").alias(c), F.col("n").alias(f"n_{c}"), F.col("grams").alias(f"grams_{c}")) for c in "ab")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(one, "a").join(other, "b").where(percent * F.greatest("n_a", "n_b") <= 100 * F.least("n_a", "n_b"))
            .where(similar(common, F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))


def in_order(gram: Column, seed: int) -> Column:
    """Place of an n-gram in the order of that seed."""
    return F.xxhash64(gram, F.lit(seed))


def leader_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of a class and a leader whose first n-grams agree under at least ``MEETINGS`` orders."""
    firsts = [F.struct(F.lit(s).alias("order"), F.array_min(F.transform("grams", lambda g, s=s: in_order(g, s))).alias("first")) for s in ORDERS]
    met = sets.select("fp", F.explode(F.array(*firsts)).alias("o")).select("fp", "o.*")
    leaders = met.groupBy("order", "first").agg(F.min("fp").alias("a"))
    return (met.join(leaders, ["order", "first"]).where("a <> fp").groupBy("a", F.col("fp").alias("b")).count()
            .where(F.col("count") >= MEETINGS).select("a", "b"))


def open_sets(sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Sets that may be similar to one of another component, with ``component`` and their prefixes (``prefix_1`` ...).

    All orders start with the n-grams of even hash, rarest first, so that only those need counting; the others follow.
    A similar set lacks at most ``n`` less ``percent`` of the n-grams, so enough of the counted ones occur elsewhere.
    """

    def even(g: Column) -> Column:
        return g.bitwiseAND(F.lit(1)) == 0

    placed = sets.join(found, sets["fp"] == found["node"], "left").select("fp", "n", "grams", F.coalesce("component", "fp").alias("component"))
    grams = placed.select("fp", "component", F.explode(F.filter("grams", even)).alias("gram"))
    held = grams.groupBy("gram").agg(F.count("*").alias("held_by"), (F.min("component") != F.max("component")).alias("across")).where("held_by > 1")
    known = grams.select("fp", "gram").join(held, "gram").groupBy("fp").agg(
        F.count_if("across").alias("across"), F.collect_list(F.struct("held_by", "gram")).alias("shared"))
    spare = F.col("n") - F.ceil(percent * F.col("n") / 100)
    rows = placed.join(known, "fp", "left").withColumn("counted", F.size(F.filter("grams", even)))
    rows = rows.where(F.coalesce("across", F.lit(0)) >= F.col("counted") - spare)

    def prefix(seed: int) -> Column:
        shared = F.coalesce("shared", F.array().cast("array<struct<held_by:bigint,gram:bigint>>"))
        ranked = F.sort_array(F.transform(shared, lambda x: F.struct(x["held_by"], in_order(x["gram"], seed), x["gram"].alias("gram"))))
        rest = F.sort_array(F.transform(F.filter("grams", lambda g: ~even(g)), lambda g: F.struct(in_order(g, seed), g.alias("gram"))))
        alone = F.col("counted") - F.size(shared)
        return F.concat(F.transform(F.slice(ranked, 1, F.greatest(F.lit(0), spare + 1 - alone).cast("int")), lambda x: x["gram"]),
                                    F.transform(F.slice(rest, 1, F.greatest(F.lit(0), spare + 1 - F.col("counted")).cast("int")), lambda x: x["gram"]))

    return rows.select("fp", "n", "component", "grams", *(prefix(s).alias(f"prefix_{s}") for s in ORDERS))


def links_within(x: pd.DataFrame, y: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links (a, b) from the sets of ``x`` to other components in ``y``.

    Components are joined as links are found, so there are fewer links than components.
    """

    def postings(column: str) -> tuple[np.ndarray, np.ndarray]:
        grams, owner = np.concatenate(y[column].tolist()), np.repeat(np.arange(len(y)), y[column].str.len())
        order = np.argsort(grams, kind="stable")
        return grams[order], owner[order]

    def holders(grams: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """How many of ``grams`` each set of ``y`` holds."""
        low, high = (np.searchsorted(index[0], grams, side) for side in ("left", "right"))
        sizes = high - low
        at = np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        return np.bincount(index[1][at], minlength=len(y))

    prefixes, whole = [(f"prefix_{s}", postings(f"prefix_{s}")) for s in ORDERS], postings("grams")
    n, component, fps, out, joined = y["n"].to_numpy(), y["component"].to_numpy(copy=True), y["fp"].to_numpy(), [], {}
    for row in x.to_dict("records"):
        own = row["component"]
        while own in joined:
            own = joined[own]
        able = (component != own) & (percent * np.maximum(n, row["n"]) <= 100 * np.minimum(n, row["n"]))
        for name, index in prefixes:
            if able.any():
                able &= holders(row[name], index) > 0
        if able.any():
            common = holders(row["grams"], whole)
            found = np.flatnonzero(able & (100 * common >= percent * (n + row["n"] - common)))
            found = found[np.unique(component[found], return_index=True)[1]]
            out += [(row["fp"], int(fp)) for fp in fps[found]]
            joined.update(dict.fromkeys(component[found].tolist(), own))
            component[np.isin(component, component[found])] = own
    return out


def links_between_components(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all components of ``sets`` (see ``open_sets``) which any similar pair joins.

    Sets are dealt into blocks by their first n-gram, a frequent one over several.  A set goes to each block that holds one of
    its prefix n-grams.
    """
    first = F.array_min(F.transform("grams", lambda g: in_order(g, ORDERS[0])))
    places = sets.select("fp", first.alias("first"))
    blocks = 1 + sets.count() // BLOCK
    salts = places.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).alias("salts"))
    block = F.xxhash64(F.pmod("first", F.lit(blocks)), F.pmod(F.xxhash64("fp"), "salts"))
    places = freeze(places.join(salts, "first").select("fp", block.alias("block")), "blocks")
    held = sets.select("fp", F.explode(f"prefix_{ORDERS[0]}").alias("gram")).join(places, "fp")
    there = held.select("gram", F.col("block").alias("other")).distinct()
    sent = held.join(there, "gram").select("fp", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")).distinct()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = (rows[rows["block"] == rows[c]] for c in ("one", "two"))
        return pd.DataFrame(links_within(x, y, percent) if len(x) and len(y) else [], columns=["a", "b"], dtype="int64")

    return sent.join(sets, "fp").groupBy("one", "two").applyInPandas(compare, "a long, b long")


def join_similar(docs: DataFrame, key: str = "doc_id", width: int = 5, percent: int = 75) -> DataFrame:
    """(key, n_shingles, component_id) for each row: the documents that links of similar texts lead to.

    Two documents link if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.
    ``component_id`` is the smallest key that links reach, its own included.  A-Z are lower-cased.  A text with
    fewer words is one shingle; an empty, blank or null text has none and links with nothing.  Rows that repeat a
    key are documents of their own that happen to share its name.  A row with a null key belongs to the component of its text, which is
    null if no row there has a key.  An empty table gives an empty result.  Other columns are ignored.

    N-grams are compared as 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    # a row without a key is found again by the hash of its text
    docs = docs.select(F.col(key).alias("key"), F.when(F.col(key).isNull(), F.xxhash64(text)).alias("unkeyed"), text.alias("text"))
    members = freeze(set_table(docs, width), "shingle-sets")
    classes = members.where("n > 0").groupBy("fp", "n").agg(F.min("key").alias("key"), F.min("unkeyed").alias("unkeyed"))
    total = classes.agg(F.sum("n")).first()[0] or 0
    shared = shared_counts(docs, width, percent, 1 + total * (100 - percent + SHARED_FIRST) // 100 // GRAMS_TOGETHER)
    smallest = F.ceil(percent * F.col("n") / 100)  # size of a similar set
    matched = classes.join(shared, "fp").where(F.col("shared") > F.floor(smallest * SHARED_FIRST / 100)).select(
        "fp", F.col("key").alias("first"), F.when(F.col("key").isNull(), F.col("unkeyed")).alias("first_unkeyed"))
    same = F.col("key").eqNullSafe(F.col("first")) & F.col("unkeyed").eqNullSafe(F.col("first_unkeyed"))

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            texts = [x for x in dict.fromkeys(zip(*(c.to_pylist() for c in batch.columns), strict=True)) if x[0] not in seen]
            sets = [s for run in portions([t for _, t in texts]) for s in shingle_sets(run, width)]
            rows = [*{fp: (fp, len(s), s.view(np.int64)) for (fp, _), s in zip(texts, sets, strict=True) if fp == fingerprint(s)}.values()]
            seen.update(fp for fp, _, _ in rows)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=["fp", "n", "grams"])

    sets = freeze(docs.join(matched, same).select("fp", "text").mapInArrow(grams_of, "fp long, n long, grams array<long>"), "open-sets")
    links = freeze(verify(leader_pairs(sets), sets, percent), "links")
    left = freeze(open_sets(sets, connected_components(links), percent), "open-sets")
    found = connected_components(links.unionAll(links_between_components(left, percent)))

    named = classes.join(found, classes["fp"] == found["node"], "left").select("fp", "n", "key", F.coalesce("component", "fp").alias("component"))
    first = named.groupBy("component").agg(F.min("key").alias("component_id"))
    placed = named.join(first, "component").select("fp", "n", "component_id")
    return (members.join(placed, ["fp", "n"], "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, columns unchanged, without all but the first document of each component.

    Of rows that repeat a key one stays; rows with a null key all stay.
    """
    extra = join_similar(docs, key, **options).where(F.col("component_id") != F.col(key)).select(key).distinct()
    named = docs.where(F.col(key).isNotNull()).join(extra, key, "left_anti").dropDuplicates([key])
    return named.select(docs.columns).unionByName(docs.where(F.col(key).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every stored document under links of near-duplicate texts."""
    return join_similar(read_columns(spark, data_dir, "documents", ["doc_id", "text"]))
