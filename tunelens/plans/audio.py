"""Audio features: the sidecar-typed parse of feature lines, its quarantine,
summaries, correlations, the labelled feature table, standardization and PCA."""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tunelens.functions.columns import is_decimal_text, unwrap_key
from tunelens.operators.aggregates import correlated_pairs, correlation_matrix, describe_numeric
from tunelens.operators.encoding import index_labels
from tunelens.operators.filters import drop_incomplete
from tunelens.operators.joins import attach_labels
from tunelens.operators.splits import stratified_split
from tunelens.plans.labels import POSITIVE_GENRE
from tunelens.plans.reports import REPORT_SONGS_SQL, clean_labels_frame
from tunelens.session import materialize, new_work_path, reuse
from tunelens.sources.sidecar import parse_delimited_lines, schema_from_sidecar, sidecar_schema_table
from tunelens.sources.tables import read_table

# Jobs of this module, by name.
JOBS = (
    "sidecar_schema",
    "load_audio_features",
    "labelled_features",
    "feature_parse_quarantine",
    "feature_rows_per_track",
    "numeric_feature_summary",
    "feature_correlations",
    "highly_correlated_features",
    "feature_rank_correlations",
    "electronic_class_balance",
    "genre_index",
    "genre_feature_profile",
    "stratified_label_split",
    "standardized_features",
    "pca_explained_variance",
    "pca_components_for_variance",
    "pca_projection",
)

# The field of a feature line holding the quoted track id, and the pairwise
# correlation band reported as "highly correlated".
ID_FIELD = "instance_name"
HIGH_CORRELATION = 0.7
# Principal components reported and kept for projection.
ALL_COMPONENTS = 60
KEPT_COMPONENTS = 30
# Tables the labelled feature table is built from.
LABELLED_INPUTS = ("feature_lines", "feature_attributes", "track_genres", "mismatch_lines")
# Seed and training share of the per-class split of labelled rows.
LABEL_SPLIT_SEED = 1
LABEL_TRAIN_FRACTION = 0.7


def sidecar_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, ordered schema of the feature lines, one row per field; an
    unknown attribute type fails the job."""
    return sidecar_schema_table(read_table(spark, data_dir, "feature_attributes"))


def feature_schema(spark: SparkSession, data_dir: str) -> StructType:
    """The feature lines' schema from the sidecar (read once per application and sidecar state)."""
    return reuse(spark, "feature_schema", data_dir, ("feature_attributes",),
                 lambda: schema_from_sidecar(read_table(spark, data_dir, "feature_attributes")))


def numeric_fields(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, DoubleType)]


def load_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature lines parsed with the sidecar schema (blank lines skipped; a
    malformed or missing field is null, an extra field ignored)."""
    schema = feature_schema(spark, data_dir)
    return parse_delimited_lines(read_table(spark, data_dir, "feature_lines"), schema)


def audio_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed feature lines written once as a Parquet table and read back.

    Downstream filters (such as "all 60 bands present") would otherwise be pushed
    below the parse and re-run it per field; the typed table also lets every
    later scan read only the columns it needs.
    """
    return reuse(spark, "audio_features", data_dir, ("feature_lines", "feature_attributes"),
                 lambda: materialize(load_audio_features(spark, data_dir), new_work_path(spark, "audio_features")))


def quarantine_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = feature_schema(spark, data_dir)
    positions = [i + 1 for i, f in enumerate(schema.fields) if isinstance(f.dataType, DoubleType)]
    lines = read_table(spark, data_dir, "feature_lines").where(F.trim(F.col("line")) != "")
    # split once per line; the checks below read the array column
    fields = lines.select("line", "source_file", F.split(F.col("line"), ",", -1).alias("_f"))
    numeric_ok = F.forall(F.array(*[F.lit(i) for i in positions]),
                          lambda i: is_decimal_text(F.try_element_at(F.col("_f"), i)))
    reason = (F.when(F.size("_f") != len(schema.fields), F.lit("field_count"))
              .when(~numeric_ok, F.lit("bad_number")))
    return fields.select("line", "source_file", reason.alias("reason")).where(F.col("reason").isNotNull())


def feature_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank feature lines that do not fit the sidecar schema, with the reason
    ('field_count' or 'bad_number'); written apart from the typed table."""
    audio_table(spark, data_dir)
    return materialize(quarantine_frame(spark, data_dir), new_work_path(spark, "audio_quarantine"))


def feature_rows_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks found on two or more parsed feature lines."""
    feats = audio_table(spark, data_dir).where(F.col(ID_FIELD).isNotNull())
    return (feats.groupBy(unwrap_key(ID_FIELD).alias("track_id"))
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2))


def numeric_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric attribute."""
    schema = feature_schema(spark, data_dir)
    return describe_numeric(audio_table(spark, data_dir), numeric_fields(schema))


def feature_correlations(spark: SparkSession, data_dir: str, method: str = "pearson") -> DataFrame:
    """Correlation of every ordered pair of numeric attributes over complete rows."""
    schema = feature_schema(spark, data_dir)
    return correlation_matrix(audio_table(spark, data_dir), numeric_fields(schema), method)


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation (ties share their average rank) of every pair."""
    return feature_correlations(spark, data_dir, method="spearman")


def highly_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered attribute pairs with 0.7 < Pearson r < 1."""
    return correlated_pairs(feature_correlations(spark, data_dir), HIGH_CORRELATION)


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feature rows joined to their clean genre labels: (track_id, genre,
    bands...).  A track with two labels appears once per label."""
    schema = feature_schema(spark, data_dir)
    feats = audio_table(spark, data_dir)
    joined = attach_labels(feats, clean_labels_frame(spark, data_dir), unwrap_key(F.col(ID_FIELD)),
                           "track_id", "genre")
    return joined.select("track_id", "genre", *numeric_fields(schema))


def with_electronic_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_electronic",
                         F.when(F.col("genre") == F.lit(POSITIVE_GENRE), 1).otherwise(0).cast("int"))


def electronic_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows in the Electronic class and in all other genres."""
    flagged = with_electronic_flag(labelled_features(spark, data_dir))
    return flagged.groupBy("is_electronic").agg(F.count(F.lit(1)).alias("rows"))


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre to 0-based class index over labelled feature rows, most frequent first."""
    idx = index_labels(labelled_features(spark, data_dir), "genre", out="label_index")
    return idx.select("genre", "rows", "label_index")


def genre_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and numeric attribute of the labelled feature rows: rows with a
    value (neither null nor NaN), mean and sample deviation.

    Shows which bands separate genres before any model is trained.  The bands
    are turned into (genre, attribute, value) rows and aggregated once, so the
    work is one pass whatever the number of bands.
    """
    schema = feature_schema(spark, data_dir)
    bands = numeric_fields(schema)
    rows = labelled_features(spark, data_dir)
    long = rows.select("genre", F.inline(F.array(*[F.struct(F.lit(b).alias("attribute"),
                                                              F.col(b).alias("value")) for b in bands])))
    value = F.when(~F.isnan("value"), F.col("value"))
    return (long.groupBy("genre", "attribute")
            .agg(F.count(value).cast("long").alias("rows"), F.avg(value).alias("mean"),
                 F.stddev_samp(value).alias("stddev")))


def split_labelled(df: DataFrame, label: str) -> DataFrame:
    """About 70% of each class to 'train', decided per row by a seeded hash of
    (track_id, genre)."""
    return stratified_split(df, label, LABEL_TRAIN_FRACTION, LABEL_SPLIT_SEED,
                            key_cols=["track_id", "genre"])


def stratified_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with is_electronic and a per-class 70/30 split."""
    flagged = with_electronic_flag(labelled_features(spark, data_dir))
    return split_labelled(flagged, "is_electronic").select("track_id", "genre", "is_electronic", "split")


def complete_labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    schema = feature_schema(spark, data_dir)
    bands = numeric_fields(schema)
    return drop_incomplete(labelled_features(spark, data_dir), bands), bands


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete labelled rows with each band centred and divided by its sample
    deviation (a constant band becomes 0), as an array in band order."""
    rows, bands = complete_labelled(spark, data_dir)
    assembled = VectorAssembler(inputCols=bands, outputCol="_raw").transform(rows)
    model = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True).fit(assembled)
    return model.transform(assembled).select("track_id", "genre",
                                             vector_to_array("_scaled").alias("features"))


def _standardized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    std = reuse(spark, "standardized_features", data_dir, LABELLED_INPUTS,
                lambda: materialize(standardized_features(spark, data_dir),
                                    new_work_path(spark, "standardized_features")))
    return std.withColumn("_v", array_to_vector("features"))


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance of each of the 60 principal components of the
    standardized features."""
    vectors = _standardized_vectors(spark, data_dir)
    shares = PCA(k=ALL_COMPONENTS, inputCol="_v", outputCol="_pc").fit(vectors).explainedVariance.toArray()
    schema = StructType([StructField("component", IntegerType()), StructField("share", DoubleType())])
    return spark.createDataFrame([(i + 1, max(0.0, float(s))) for i, s in enumerate(shares)], schema)


def pca_components_for_variance(spark: SparkSession, data_dir: str,
                                thresholds: tuple[float, ...] = (0.8, 0.9, 0.95, 0.99)) -> DataFrame:
    """The fewest leading principal components whose shares add up to each
    threshold: the usual way to choose how many components to keep."""
    shares = [r["share"] for r in pca_explained_variance(spark, data_dir).orderBy("component").collect()]
    rows, running, k = [], 0.0, 0
    cumulative = []
    for s_ in shares:
        running += s_
        cumulative.append(running)
    for t in thresholds:
        k = next((i + 1 for i, c in enumerate(cumulative) if c >= t - 1e-12), len(shares))
        rows.append((float(t), int(k), float(cumulative[k - 1]) if shares else None))
    schema = StructType([StructField("threshold", DoubleType()), StructField("components", IntegerType()),
                         StructField("share", DoubleType())])
    return spark.createDataFrame(rows, schema)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every standardized labelled row projected onto the top 30 components."""
    vectors = _standardized_vectors(spark, data_dir)
    model = PCA(k=KEPT_COMPONENTS, inputCol="_v", outputCol="_pc").fit(vectors)
    return model.transform(vectors).select("track_id", "genre",
                                           vector_to_array("_pc").alias("components"))


# Reference SQL (DuckDB dialect).  Feature lines are parsed like the CSV reader:
# blank lines skipped, an unparsable number null, 'NaN' a NaN, missing fields null.
def _band(i: int) -> str:
    return (f"CASE WHEN len(f) >= {i} THEN (CASE WHEN f[{i}] = 'NaN' THEN 'NaN'::DOUBLE "
            f"ELSE TRY_CAST(f[{i}] AS DOUBLE) END) END AS band_{i:02d}")


_BANDS = ",\n  ".join(_band(i) for i in range(1, 61))
_BAND_NAMES = [f"band_{i:02d}" for i in range(1, 61)]

AUDIO_FEATURES_SQL = f"""
audio AS (
  SELECT {_BANDS},
  CASE WHEN len(f) >= 61 AND f[61] <> '' THEN f[61] END AS instance_name
  FROM (SELECT string_split(line, ',') AS f FROM feature_lines WHERE trim(line) <> '')
)"""

SIDECAR_SCHEMA_SQL = """
SELECT position, attribute_name AS field_name,
       CASE lower(trim(attribute_type)) WHEN 'numeric' THEN 'double' WHEN 'string' THEN 'string'
            ELSE error('unknown attribute type') END AS spark_type,
       true AS nullable
FROM feature_attributes
"""

_OK = " AND ".join(
    f"regexp_full_match(coalesce(f[{i}], ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')"
    for i in range(1, 61))

FEATURE_PARSE_QUARANTINE_SQL = f"""
SELECT line, source_file, reason FROM (
  SELECT line, source_file,
         CASE WHEN len(f) <> 61 THEN 'field_count' WHEN NOT ({_OK}) THEN 'bad_number' END AS reason
  FROM (SELECT line, source_file, string_split(line, ',') AS f FROM feature_lines WHERE trim(line) <> ''))
WHERE reason IS NOT NULL
"""

FEATURE_ROWS_PER_TRACK_SQL = "WITH" + AUDIO_FEATURES_SQL + """
SELECT substring(instance_name, 2, 18) AS track_id, count(*)::BIGINT AS rows
FROM audio WHERE instance_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

NUMERIC_FEATURE_SUMMARY_SQL = "WITH" + AUDIO_FEATURES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{b}' AS attribute, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, max(v) AS max FROM (SELECT CASE WHEN NOT isnan({b}) THEN {b} END AS v FROM audio)"
    for b in _BAND_NAMES)

_COMPLETE = " AND ".join(f"{b} IS NOT NULL AND NOT isnan({b})" for b in _BAND_NAMES)

LABELLED_FEATURES_CTE = REPORT_SONGS_SQL + "," + AUDIO_FEATURES_SQL + f""",
labelled AS (SELECT g.track_id, g.genre, a.* EXCLUDE (instance_name)
             FROM audio a JOIN clean_labels g ON g.track_id = substring(a.instance_name, 2, 18)
             WHERE g.genre IS NOT NULL)
"""

ELECTRONIC_CLASS_BALANCE_SQL = "WITH" + LABELLED_FEATURES_CTE + """
SELECT (CASE WHEN genre = 'Electronic' THEN 1 ELSE 0 END)::INTEGER AS is_electronic, count(*)::BIGINT AS rows
FROM labelled GROUP BY 1
"""

GENRE_INDEX_SQL = "WITH" + LABELLED_FEATURES_CTE + """
SELECT genre, count(*)::BIGINT AS rows, (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::INTEGER AS label_index
FROM labelled GROUP BY genre
"""

_UNPIVOT = ", ".join(_BAND_NAMES)

FEATURE_CORRELATIONS_SQL = "WITH" + AUDIO_FEATURES_SQL + f""",
complete AS (SELECT row_number() OVER () AS rid, * FROM audio WHERE {_COMPLETE}),
long AS (UNPIVOT (SELECT rid, {_UNPIVOT} FROM complete) ON {_UNPIVOT} INTO NAME attr VALUE v),
pairs AS (SELECT a.attr AS attr_a, b.attr AS attr_b, corr(a.v, b.v) AS r
          FROM long a JOIN long b ON a.rid = b.rid GROUP BY 1, 2),
names AS (SELECT unnest({_BAND_NAMES!r}) AS attr)
SELECT x.attr AS attr_a, y.attr AS attr_b,
       CASE WHEN r IS NULL OR isnan(r) THEN NULL WHEN x.attr = y.attr THEN 1.0
            ELSE greatest(-1.0, least(1.0, r)) END AS corr
FROM names x CROSS JOIN names y LEFT JOIN pairs p ON p.attr_a = x.attr AND p.attr_b = y.attr
"""

HIGHLY_CORRELATED_FEATURES_SQL = f"""
SELECT * FROM ({FEATURE_CORRELATIONS_SQL})
WHERE attr_a < attr_b AND corr > {HIGH_CORRELATION} AND corr < 1
"""

_COMPLETE_LABELLED = "WITH" + LABELLED_FEATURES_CTE + f", complete_labelled AS (SELECT * FROM labelled WHERE {_COMPLETE})\n"

STANDARDIZED_FEATURES_SQL = _COMPLETE_LABELLED + "SELECT track_id, genre, [" + ", ".join(
    f"CASE WHEN stddev_samp({b}) OVER () = 0 THEN 0.0 "
    f"ELSE ({b} - avg({b}) OVER ()) / stddev_samp({b}) OVER () END" for b in _BAND_NAMES
) + "] AS features FROM complete_labelled"

_LONG_BANDS = " UNION ALL ".join(f"SELECT genre, '{b}' AS attribute, {b} AS value FROM labelled" for b in _BAND_NAMES)

GENRE_FEATURE_PROFILE_SQL = "WITH" + LABELLED_FEATURES_CTE + f""",
long AS ({_LONG_BANDS})
SELECT genre, attribute, count(v)::BIGINT AS rows, avg(v) AS mean, stddev_samp(v) AS stddev
FROM (SELECT genre, attribute, CASE WHEN NOT isnan(value) THEN value END AS v FROM long)
GROUP BY genre, attribute
"""

LOAD_AUDIO_FEATURES_SQL = "WITH" + AUDIO_FEATURES_SQL + "\nSELECT * FROM audio"

LABELLED_FEATURES_SQL = "WITH" + LABELLED_FEATURES_CTE + "SELECT * FROM labelled"
