"""Delimited-text and line readers and writers, and file-level record counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tunelens.functions.columns import dataset_of_path


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType,
                   sep: str = ",", header: bool = False) -> DataFrame:
    """Typed scan of headerless (or headed) delimited text, a file or a folder.

    Malformed or missing fields become null (permissive mode); the schema is
    declared, never inferred.
    """
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", header)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One string row (column ``value``) per line of text."""
    return spark.read.text(path)


#: Written and read alike: a null is ``%00``, which no coded string looks like, and an empty string is quoted.
EXACT_TEXT = {"nullValue": "%00", "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def codes_for(sep: str) -> dict[str, str]:
    """What stands for characters that would end a field or a line; the last entry keeps the others apart from text that looks like them."""
    return {c: f"%{ord(c):02X}" for c in [*sep, "\n", "\r", '"', "%"]}


def coded(value: Column, codes: dict[str, str]) -> Column:
    """A string with codes in place of characters; ``decoded`` gives it back."""
    for character, code in reversed(codes.items()):
        value = F.replace(value, F.lit(character), F.lit(code))
    return value


def decoded(value: Column, codes: dict[str, str]) -> Column:
    """The string that ``coded`` was given."""
    for character, code in codes.items():
        value = F.replace(value, F.lit(code), F.lit(character))
    return value


def each_string(df: DataFrame, change: Callable[[Column, dict[str, str]], Column], codes: dict[str, str]) -> DataFrame:
    """``df`` with ``change`` applied to its string columns."""
    names = [f"`{f.name.replace('`', '``')}`" for f in df.schema]
    return df.select(*(change(F.col(n), codes).alias(f.name) if isinstance(f.dataType, StringType) else n
                       for n, f in zip(names, df.schema, strict=True)))


def read_with_header(spark: SparkSession, path: str, schema: StructType | None = None,
                     sep: str = ",") -> DataFrame:
    """Reload text that ``write_delimited`` wrote, by header name.

    Every line break ends a row, so large files are split between tasks.
    With ``schema`` the columns are typed as declared (matched by header name, so
    numbers come back as numbers); without it every column is a string.
    """
    reader = spark.read.options(**EXACT_TEXT).option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return each_string(reader.csv(path), decoded, codes_for(sep))


def write_delimited(df: DataFrame, path: str, header: bool = False, sep: str = ",") -> None:
    """Write a folder of delimited parts; fails if ``path`` already exists.

    In strings, separators, line breaks, quotes and percent signs are written as codes like ``%0A``, so every string survives.
    Vector columns must be flattened to arrays or scalars first.
    """
    (each_string(df, coded, codes_for(sep)).write.mode("errorifexists").options(**EXACT_TEXT)
     .option("header", header)
     .option("sep", sep)
     .csv(path))


#: Codes in tab-delimited lines.
ESCAPES = {"\t": "%09", "\n": "%0A", "\r": "%0D", "%": "%25"}


def escaped_line(columns: list[Column]) -> Column:
    """The string ``columns`` as one tab-delimited line; a null is an empty field."""
    return F.concat_ws("\t", *(F.coalesce(coded(c, ESCAPES), F.lit("")) for c in columns))


def read_escaped(spark: SparkSession, path: str, schema: StructType, partition: str) -> DataFrame:
    """Typed scan of lines made by ``escaped_line``, in subfolders that name the string column ``partition``.

    Every line break ends a row, so large files are split between tasks.  Empty, missing and malformed fields are null.
    """
    lines = spark.read.schema(f"value string, `{partition}` string").option("lineSep", "\n").text(path)
    fields = F.split("value", "\t")

    def typed(i: int, field: StructField) -> Column:
        value = F.nullif(F.get(fields, F.lit(i)), F.lit(""))
        return decoded(value, ESCAPES).try_cast(field.dataType).alias(field.name)

    held = [f for f in schema if f.name != partition]
    return lines.select(*(typed(i, f) for i, f in enumerate(held)), partition).select(*schema.names)


def count_records(spark: SparkSession, root: str, by: str = "file") -> DataFrame:
    """Lines per file (``by="file"``) or per dataset folder (``by="dataset"``).

    Reads every file below ``root`` as text (gzip is decompressed, an unterminated
    last line counts), so the count is one distributed job rather than a serial
    loop over files.  Empty files produce no row.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(root)
             .select(F.col("_metadata.file_path").alias("source_file")))
    if by == "file":
        return lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    if by == "dataset":
        return (lines.groupBy(dataset_of_path("source_file").alias("dataset"))
                .agg(F.count_distinct("source_file").alias("files"),
                     F.count(F.lit(1)).alias("lines")))
    raise ValueError(f"by must be 'file' or 'dataset', not {by!r}")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing (path, size_bytes, modified_at) of every file below ``root``.

    Uses the binary-file source with only metadata columns selected, so file
    contents are never read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))


def summarize_listing(listing: DataFrame) -> DataFrame:
    """Per dataset folder of a (path, size_bytes, modified_at) listing: the number
    of non-empty files, their bytes and the latest modification.  Zero-byte
    markers are left out, so a folder of only empty files has no row."""
    return (listing.where(F.col("size_bytes") > 0)
            .groupBy(dataset_of_path("path").alias("dataset"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("size_bytes").cast("long").alias("total_bytes"),
                 F.max("modified_at").alias("last_modified")))


def dataset_sizes(spark: SparkSession, root: str) -> DataFrame:
    """File count and bytes per dataset folder below ``root``, from file metadata only."""
    return summarize_listing(list_files(spark, root))
