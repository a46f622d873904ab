"""Mix sources to target weights with proportionate-fair scheduling.

Each source is cut into blocks of documents.  With weight w, block i of a source
may not run before slot floor(i / w) and must have run by slot ceil((i + 1) / w);
of the blocks that may run, the one with the earliest deadline goes next.  So at
every slot each source is less than one block away from its exact share.

Shares are whole blocks per period, so the schedule repeats until a source runs
out; from then on the others share its slots.  Only one short schedule for each
such phase is computed, and every document finds its slot from its rank within
its source, which keeps the work on documents parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.common import free_name, let, read_columns
from tunelens.session import freeze

#: Documents ranked by one task at a time, whatever share of all rows their source holds.
RANKED_TOGETHER = 2_000


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> DataFrame:
    """Target weights (source, weight) that lift small sources: documents to the power ``power``."""
    return (docs.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
            .agg(F.pow(F.count("*"), F.lit(power)).alias("weight")))


def earliest_deadline_first(quotas: Column) -> Column:
    """Slots of one period: for each slot the position in ``quotas`` of the source that runs.

    ``quotas`` holds a struct for each source, whose ``b`` is its blocks in the period.
    """
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q["b"])

    def run(slots: Column) -> Column:
        def step(state: Column, t: Column) -> Column:
            def deadline(q: Column, k: Column) -> Column:
                done = F.get(state["done"], k)
                may_run = (done < q["b"]) & (F.floor(done * slots / q["b"]) <= t)
                return F.when(may_run, F.struct(F.ceil((done + 1) * slots / q["b"]).alias("deadline"), k.alias("k")))

            return let(F.array_min(F.transform(quotas, deadline))["k"], lambda k: F.struct(
                F.transform(state["done"], lambda d, j: d + (j == k).cast("long")).alias("done"),
                F.concat(state["order"], F.array(k)).alias("order")))

        start = F.struct(F.transform(quotas, lambda q: F.lit(0).cast("long")).alias("done"),
                         F.array().cast("array<int>").alias("order"))
        return F.aggregate(F.sequence(F.lit(0).cast("long"), slots - 1), start, step, lambda s: s["order"])

    return let(total, run)


def schedule(sources: DataFrame) -> DataFrame:
    """Phases of the mix from one row per source (source, blocks, quota).

    Returns (source, quota, phase_start, first_slot, period_slots, nth, slot): within the phase
    that starts with period ``phase_start``, block ``nth`` of the source in a period takes ``slot``.
    """
    one = sources.agg(F.sort_array(F.collect_list(F.struct("source", "blocks", "quota"))).alias("s"))
    full = F.transform("s", lambda x: F.floor(x["blocks"] / x["quota"]))
    changes = F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), full, F.transform(full, lambda p: p + 1)))
    phases = one.select("s", F.explode(changes).alias("phase_start")).select("phase_start", F.transform("s", lambda x: F.struct(
        x["source"].alias("source"), x["quota"].alias("quota"),
        F.greatest(F.lit(0), F.least(x["quota"], x["blocks"] - F.col("phase_start") * x["quota"])).alias("b"))).alias("quotas"))
    phases = phases.withColumn("period_slots", F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["b"])).where("period_slots > 0")
    by_start = Window.orderBy("phase_start")  # a few rows: two for each source
    phases = phases.withColumn("periods", F.lead("phase_start").over(by_start) - F.col("phase_start"))
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    phases = phases.withColumn("first_slot", F.coalesce(F.sum(F.col("periods") * F.col("period_slots")).over(before), F.lit(0)))
    slots = phases.select("*", F.posexplode(earliest_deadline_first(F.col("quotas"))).alias("slot", "k"))
    nth = F.row_number().over(Window.partitionBy("phase_start", "k").orderBy("slot")) - 1
    return slots.select(F.get("quotas", F.col("k"))["source"].alias("source"), F.get("quotas", F.col("k"))["quota"].alias("quota"),
                        "phase_start", "first_slot", "period_slots", nth.cast("long").alias("nth"), F.col("slot").cast("long").alias("slot"))


def rank_within_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Number the rows (key, source) of each source from 0 in a hashed order.

    A source is ranked in groups of about ``RANKED_TOGETHER`` rows whose offsets are added up,
    so the largest source never meets in one task.
    """
    h = F.xxhash64("key", "source")
    groups = sources.select("source", F.ceil(F.col("docs") / RANKED_TOGETHER).alias("groups"))
    dealt = docs.withColumn("h", h).join(groups, "source").withColumn("g", F.pmod(F.col("h"), F.col("groups"))).drop("groups")
    before = Window.partitionBy("source").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("source", "g").count().select("source", "g", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("source", "g").orderBy("h", "key")) - 1
    return dealt.withColumn("within", within).join(offsets, ["source", "g"]).select("key", "source", (F.col("offset") + F.col("within")).alias("rank"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", source: str = "source",
                block_docs: int = 16, resolution: int = 1000) -> DataFrame:
    """Place every document in the mix: (key, source, block, slot, place).

    Reading by ``slot`` (which names one block) and then ``place`` gives the mix.
    ``weights`` (source, weight) are relative and are rounded to multiples of
    1 / ``resolution``, at least one; a source without a positive weight gets that
    least share.  By default they are ``tempered_weights``.  The number of sources
    is taken to be small, as each needs a weight.

    Nothing is left out or repeated: when a source runs out, the others go on in
    their proportions.  A null source counts as the empty name.  Rows that repeat
    a (key, source) pair share one place, and the result holds the pair once.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    named = docs.select(F.col(key).alias("key"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")).distinct()
    weights = tempered_weights(docs, source) if weights is None else weights
    weights = weights.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    sized = named.groupBy("source").agg(F.count("*").alias("docs")).join(weights.groupBy("source").agg(F.max("weight").alias("weight")), "source", "left")
    share = F.coalesce(F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(0))), F.lit(0.0))
    sources = freeze(sized.select("source", "docs", F.ceil(F.col("docs") / block_docs).alias("blocks"),
                                  F.greatest(F.lit(1), F.round(share * resolution)).cast("long").alias("quota")), "mix-sources")
    plan = freeze(schedule(sources), "mix-schedule")
    starts = plan.groupBy("source", "quota").agg(F.sort_array(F.collect_set("phase_start")).alias("starts"))
    placed = (rank_within_source(named, sources).join(starts, "source")
              .withColumn("block", F.floor(F.col("rank") / block_docs)).withColumn("period", F.floor(F.col("block") / F.col("quota")))
              .withColumn("phase_start", F.array_max(F.filter("starts", lambda p: p <= F.col("period"))))
              .withColumn("nth", F.col("block") % F.col("quota")))
    return (placed.join(plan.drop("quota"), ["source", "phase_start", "nth"])
            .select(F.col("key").alias(key), F.col("source").alias(source), "block",
                    (F.col("first_slot") + (F.col("period") - F.col("phase_start")) * F.col("period_slots") + F.col("slot")).alias("slot"),
                    (F.col("rank") % block_docs).alias("place")))


def with_places(docs: DataFrame, key: str = "doc_id", source: str = "source", slot: str = "slot", place: str = "place", **options) -> DataFrame:
    """All rows of ``docs`` with their ``slot`` and ``place`` in the mix; both depend on the rows alone, not on how they are dealt."""
    names = [free_name(docs, n) for n in ("mix_key", "mix_source")]
    places = mix_sources(docs, key=key, source=source, **options).select(
        F.col(key).alias(names[0]), F.col(source).alias(names[1]), F.col("slot").alias(slot), F.col("place").alias(place))
    same = docs[key].eqNullSafe(places[names[0]]) & (F.coalesce(docs[source].cast("string"), F.lit("")) == places[names[1]])
    return docs.join(places, same).drop(*names)


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """All rows of ``docs``, columns unchanged, range-partitioned and sorted into the mixed order."""
    slot, place = free_name(docs, "mix_slot"), free_name(docs, "mix_place")
    placed = with_places(docs, slot=slot, place=place, **options)
    return placed.repartitionByRange(slot, place).sortWithinPartitions(slot, place).drop(slot, place)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all stored documents in a mix that lifts small sources."""
    return mix_sources(read_columns(spark, data_dir, "documents", ["doc_id", "source"]))
