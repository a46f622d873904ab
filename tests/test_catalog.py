"""The job catalog and the command line."""

from __future__ import annotations

import inspect
from tunelens.plans.catalog import jobs


def test_every_catalogued_job_takes_spark_and_a_folder():
    table = jobs()
    assert len(table) > 60
    for name, fn in table.items():
        assert fn.__name__ == name
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
