"""Every job of the library by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of (spark, data_dir) returning the result."""
    from tunelens.plans import activity, audio, classify, companions, deliveries, inventory, labels, recommend, reports

    table: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (reports, deliveries, activity, inventory, labels, audio, classify, companions, recommend):
        for name in getattr(module, "JOBS", ()):
            table[name] = getattr(module, name)
    return table
