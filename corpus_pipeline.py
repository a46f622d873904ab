"""Prepare a corpus for training: the stages a table of documents goes through, in order.

Each stage reads all that the one before it kept.  The first three drop documents, the fourth puts
the rest in the order of the source mix, and the last turns them into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.common import tokenizer_file
from tunelens.llm.language_id import keep_identified
from tunelens.llm.mixing import in_mixed_order, with_places
from tunelens.llm.ngram_join import keep_one_of_each
from tunelens.llm.piece_codec import encode_pieces
from tunelens.llm.quality import keep_good
from tunelens.session import freeze, table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without words of a known language."""
    return keep_identified(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or hold little but lines common to their source."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of the source mix."""
    return in_mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the checks of the encoding and its place in the mix.

    Files are not read back in the order in which they were written, so the order is kept as columns: reading by ``slot`` and
    then ``place`` gives the mix.
    """
    placed = with_places(docs.select("doc_id", "source", "text")).select(F.struct("doc_id", "slot", "place").alias("document"), "text")
    coded = encode_pieces(placed, tokenizer_file("piece_bpe_32k.model"), "document")
    return coded.select("document.doc_id", *coded.columns[1:], "document.slot", "document.place")


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
