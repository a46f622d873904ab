"""Quality rules: statistics of each text, and lines that many documents of a host share.

Normalised lines are hashed and counted per host; lines that more than
a given share of its texts hold are boilerplate and are removed, and documents with too little left are
rejected.  All of it is DataFrame expressions: the statistics of a text are
computed in its own row, and only hashes of distinct lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.common import BLANK_CLASS, BLANKS, free_name, let, read_columns, remove_all
from tunelens.session import freeze

SYMBOLS = "#*$%&|<>"
#: Words in a window that must not repeat, and the least words of a document.
WINDOW, LEAST_WORDS = 8, 20


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_CLASS + "+"), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs at least twice."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def spans(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda x, k: (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]))
            starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
            return F.aggregate(
                starts, F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
                lambda a, i: F.struct((i + window).alias("upto"), (a["n"] + i + window - F.greatest(a["upto"], i)).alias("n")),
                lambda a: a["n"])

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(by_hash, spans))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - window + 1), lambda i: F.xxhash64(F.slice(hashes, i, window)))

    return F.when(F.size(words) <= window, 0).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered))


def text_statistics(text: Column) -> Column:
    """Struct (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) of a text.

    Words are runs of anything but ASCII blanks.  A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("again")))

    def report(c: Column) -> Column:
        return F.struct(
            c["n"].alias("n_words"),
            F.length(remove_all(text, BLANKS)).cast("long").alias("word_chars"),
            (F.length(text) - F.length(remove_all(text, SYMBOLS))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            c["again"].alias("n_repeat_words"),
            ((c["n"] < LEAST_WORDS) | (100 * c["again"] > 30 * c["n"])).alias("base_failed"))

    return let(counts, report)


def hashed_lines(text: Column) -> Column:
    """Array of structs (line, n_words): the lines of a text that hold a word.

    Lines are hashed after lower-casing and folding blanks.
    """
    folded = F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09\x0B-\x0D]+", " "), "\n")
    return F.transform(F.filter(F.transform(folded, lambda x: F.trim(x)), lambda x: x != ""), lambda x: F.struct(
        F.xxhash64(x).alias("line"), (F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words")))


def host_name(host: str) -> Column:
    return F.coalesce(F.col(host).cast("string"), F.lit(""))


def words_in_common_lines(measured: DataFrame, share: float, least: int) -> DataFrame:
    """(host, text_hash, cut): how many words of a text lie in lines that are common at its host, where there are any.

    A line is common if it is in over ``share`` of a host's distinct texts, and in more than ``least`` of them.  Identical
    copies count as one document, so that a text is not boilerplate for being copied.
    """
    copies = measured.groupBy("host", "text_hash").agg(F.count("*").alias("copies"))
    texts = copies.groupBy("host").agg(F.count("*").alias("texts"))
    lines = measured.select("host", "text_hash", F.explode("lines").alias("l")).groupBy("host", "text_hash", "l.line").agg(F.sum("l.n_words").alias("words"))
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("found")).where(F.col("found") > least)
              .join(texts, "host").where(F.col("found") > share * F.col("texts")).select("host", "line"))
    return lines.join(common, ["host", "line"]).groupBy("host", "text_hash").agg(F.sum("words").alias("words")).join(
        copies, ["host", "text_hash"]).select("host", "text_hash", (F.col("words") / F.col("copies")).cast("long").alias("cut"))


def judged_rows(docs: DataFrame, key: str, host: str, share: float = 0.05, least: int = 2, least_left: int = LEAST_WORDS) -> DataFrame:
    """What ``judge_quality`` returns, and the ``host`` and ``text_hash`` of each row.  Texts are read once."""
    measured = freeze(docs.select(F.col(key).alias("key"), host_name(host).alias("host"), F.xxhash64("text").alias("text_hash"),
                                  text_statistics(F.col("text")).alias("s"), hashed_lines(F.col("text")).alias("lines")), "measured-texts")
    judged = measured.drop("lines").join(words_in_common_lines(measured, share, least), ["host", "text_hash"], "left")
    cut = F.coalesce("cut", F.lit(0))
    return judged.select("key", "host", "text_hash", "s.*", cut.alias("n_removed_words")).withColumn(
        "kept", ~F.col("base_failed") & ((F.col("n_removed_words") == 0) | (F.col("n_words") - F.col("n_removed_words") >= least_left)))


def judge_quality(docs: DataFrame, key: str = "doc_id", host: str = "source", **limits) -> DataFrame:
    """One row per document with its statistics, the verdict ``kept`` and ``n_removed_words``.

    A document is rejected if its base statistics fail, or if fewer than
    ``least_left`` words are left once lines common to its host are removed.
    The ``share`` of texts with a line decides for small and large hosts alike; ``least`` only keeps a
    text and its edited copy from making each other's lines common.
    Null keys and hosts are values like any other, and rows that share a key are judged each by its own text.
    Null, empty and blank texts have no words and are rejected.  An empty table gives an empty result.
    Other columns are ignored.
    """
    return judged_rows(docs, key, host, **limits).select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words")


def keep_good(docs: DataFrame, key: str = "doc_id", host: str = "source", **limits) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their columns unchanged; each row is judged, not its key."""
    bad = judged_rows(docs, key, host, **limits).where("not kept").select(F.col("host").alias("bad_host"), F.col("text_hash").alias("bad_text")).distinct()
    names = [free_name(docs, c) for c in bad.columns]
    bad = bad.toDF(*names)
    return docs.join(bad, (host_name(host) == bad[names[0]]) & (F.xxhash64("text") == bad[names[1]]), "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every stored document."""
    return judge_quality(read_columns(spark, data_dir, "documents", ["doc_id", "text", "source"]))
