"""URL filter: fixed rules first, then a classifier over character n-grams of host and path.

The classifier is a logistic regression on hashed character n-grams, trained
from a small table of labelled URLs.  Everything runs as DataFrame expressions
and MLlib, so pages are judged where they are scanned, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.common import free_name, read_columns
from tunelens.session import freeze

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Rules applied to crawled pages; the longest that fits a URL decides.
PAGE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: (-len(r.name), r.verdict != "block"))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def character_ngrams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All character n-grams of ``text``, framed so that its ends count as characters."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1))),
                         lambda i, n=n: F.substring(framed, i, F.lit(n))) for n in sizes]
    return reduce(lambda a, b: F.concat(a, b), grams)


def labelled_sample(pages: DataFrame, rules: tuple[Rule, ...] = PAGE_RULES, max_rows: int = 2000) -> DataFrame:
    """At most ``max_rows`` URLs (``url``, ``blocked`` 0/1) whose verdict the rules already state.

    The choice follows a hash of the URL, so it does not depend on file order.
    """
    rule = matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)
    known = pages.select("url", rule.alias("rule")).where("rule is not null")
    return (known.select("url", (F.col("rule.verdict") == "block").cast("double").alias("blocked"))
            .orderBy(F.xxhash64("url"), "url").limit(max_rows))


def classify_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = PAGE_RULES,
                  buckets: int = 4096) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to rows with a ``url``.

    The longest fitting rule decides; without one, the classifier trained on
    ``labelled`` (``url``, ``blocked`` 0/1, a small table) does.  Rows of
    ``labelled`` with a null are ignored.  If it holds no blocked URL, or none at
    all, what no rule covers is allowed; if it holds only blocked ones, blocked.
    Null URLs and URLs without ``://`` have an empty host and path and are judged
    by the classifier.  Repeated rows are judged alike.  Columns of ``pages``
    named like an added one are replaced.
    """
    grams, vector, model_says = (free_name(pages, n) for n in ("ngrams", "features", "model_says"))
    hashing = HashingTF(inputCol=grams, outputCol=vector, numFeatures=buckets, binary=True)

    def features(df: DataFrame) -> DataFrame:
        return hashing.transform(df.withColumn(grams, character_ngrams(F.concat(df["host"], df["path"]))))

    def parts(df: DataFrame) -> DataFrame:
        return df.withColumns({"host": host_of(df["url"]), "path": path_of(df["url"])})

    known = parts(labelled.select("url", F.col("blocked").cast("double").alias("blocked")).dropna())
    known = freeze(features(known).select("blocked", vector).coalesce(1), "labelled-urls")
    classes = {r["blocked"] for r in known.select("blocked").distinct().limit(3).collect()}
    judged = parts(pages)
    if len(classes) > 1:
        model = LogisticRegression(featuresCol=vector, labelCol="blocked", regParam=0.01, maxIter=30,
                                   predictionCol=model_says, probabilityCol="", rawPredictionCol="").fit(known)
        judged = model.transform(features(judged))
        blocked = F.col(model_says) == 1.0
    else:
        blocked = F.lit(classes == {1.0})
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (judged.withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(F.col("rule.verdict"), F.when(blocked, "block").otherwise("allow")))
            .withColumn("rule", F.col("rule.rule"))
            .drop(grams, vector, model_says))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page by its URL: page_id, host, path, rule, verdict."""
    pages = read_columns(spark, data_dir, "pages", ["page_id", "url"])
    return classify_urls(pages, labelled_sample(pages)).select("page_id", "host", "path", "rule", "verdict")
