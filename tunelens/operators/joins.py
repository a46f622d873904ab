"""Key-list joins: exclusion, inclusion, labelling and truth attachment.

All are equi-joins left to the optimizer: with AQE on, a key list whose runtime
size is under the broadcast threshold is broadcast, anything larger is
dealt out by key and looked up in hash tables or, if its partitions are large,
sort-merge joined (and a skewed side is split).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.session import prefer_hash_joins


def blocked_keys(blocked: DataFrame, key: str, accepted: DataFrame | None = None,
                 accepted_key: str | None = None) -> DataFrame:
    """Blocked keys, less any key on the accepted list.

    Repeated keys are left in: an anti- or semi-join only tests membership, so
    they cannot multiply rows, and skipping the distinct saves a shuffle.
    """
    keys = blocked.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
    if accepted is not None:
        ok = accepted.select(F.col(accepted_key or key).alias("_key"))
        keys = keys.join(ok, "_key", "left_anti")
    return keys


def exclude_keys(df: DataFrame, blocked: DataFrame, on: str, blocked_key: str | None = None,
                 accepted: DataFrame | None = None, accepted_key: str | None = None) -> DataFrame:
    """Remove rows whose ``on`` value is a blocked key (unless it is also accepted).

    A left anti-join: rows are never multiplied however often a key is listed,
    and rows with a null key stay.
    """
    prefer_hash_joins(df.sparkSession)
    keys = blocked_keys(blocked, blocked_key or on, accepted, accepted_key)
    return df.join(keys, df[on] == keys["_key"], "left_anti")


def keep_keys(df: DataFrame, keys: DataFrame, on: str, key: str | None = None) -> DataFrame:
    """Keep rows whose ``on`` value occurs in ``keys`` (a left semi-join)."""
    k = keys.select(F.col(key or on).alias("_key"))
    return df.join(k, df[on] == k["_key"], "left_semi")


def attach_labels(features: DataFrame, labels: DataFrame, left_key: Column,
                  right_key: str, label: str) -> DataFrame:
    """Inner-join features to labels on a computed key, keeping labelled rows only.

    A feature row matching two label rows appears twice.
    """
    lab = labels.filter(F.col(label).isNotNull())
    return features.join(lab, left_key == lab[right_key], "inner")


def attach_truth(recs: DataFrame, heldout: DataFrame, on: list[str]) -> DataFrame:
    """Left-join held-out ratings to recommendations by (user, item), keeping misses."""
    return recs.join(heldout, on, "left")
