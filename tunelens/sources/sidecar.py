"""Schemas held as data: a sidecar table of (position, name, type) rows describes
the fields of another, headerless, delimited file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tunelens.functions.columns import is_decimal_text

# Sidecar type names (compared trimmed and case-insensitively) and the Spark type each maps to.
SIDECAR_TYPES = {"numeric": "double", "string": "string"}

_SPARK_TYPES = {"double": DoubleType(), "string": StringType()}


def sidecar_schema_table(attributes: DataFrame, position: str = "position",
                         name: str = "attribute_name", kind: str = "attribute_type") -> DataFrame:
    """One row per sidecar row: (position, field_name, spark_type, nullable).

    An unknown type raises an error before anything is produced.
    """
    normalized = F.lower(F.trim(F.col(kind)))
    mapped = F.lit(None).cast("string")
    for source, target in SIDECAR_TYPES.items():
        mapped = F.when(normalized == source, F.lit(target)).otherwise(mapped)
    unknown = attributes.where(mapped.isNull()).select(kind).first()
    if unknown is not None:
        raise ValueError(f"unknown attribute type: {unknown[0]}")
    return attributes.select(
        F.col(position).cast("int").alias("position"),
        F.col(name).alias("field_name"),
        mapped.alias("spark_type"),
        F.lit(True).alias("nullable"),
    )


def schema_from_sidecar(attributes: DataFrame, **columns: str) -> StructType:
    """Build the ``StructType`` a sidecar describes, fields in position order.

    Only the sidecar (one row per field) reaches the driver.
    """
    rows = sidecar_schema_table(attributes, **columns).orderBy("position").collect()
    return StructType([StructField(r["field_name"], _SPARK_TYPES[r["spark_type"]], True)
                       for r in rows])


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}"
                     for f in schema.fields)


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _typed(schema: StructType, prefix: str = "") -> list[Column]:
    """The text fields with their declared types; a numeric field that is no decimal number becomes null."""
    columns = [(f, F.col(f"{prefix}`{f.name}`")) for f in schema.fields]
    return [(F.when(is_decimal_text(c), c.cast("double")) if f.dataType == DoubleType() else c).alias(f.name) for f, c in columns]


def parse_delimited_lines(lines: DataFrame, schema: StructType, line: str = "line",
                          sep: str = ",", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Parse a column of delimited text with ``schema``, as the CSV reader would.

    Blank lines are skipped.  Malformed fields become null, a short line leaves
    its missing fields null and extra fields are ignored (permissive mode).
    ``keep`` names input columns passed through beside the parsed fields.
    """
    parsed = F.from_csv(F.col(line), _ddl(_as_text(schema)), {"sep": sep, "mode": "PERMISSIVE"})
    return (lines.filter(F.trim(F.col(line)) != "")
            .select(*[F.col(k) for k in keep], parsed.alias("_parsed"))
            .select(*keep, *_typed(schema, "_parsed.")))


def read_with_sidecar(spark: SparkSession, path: str | list[str], attributes: DataFrame,
                      sep: str = ",") -> DataFrame:
    """Scan headerless delimited files with the schema their sidecar describes."""
    schema = schema_from_sidecar(attributes)
    text = spark.read.schema(_as_text(schema)).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
    return text.select(*_typed(schema))
