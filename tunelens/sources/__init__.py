"""Typed readers and writers for the raw listening, report, feature and label data."""

from tunelens.sources.tables import SCHEMAS, read_table
from tunelens.sources.text import (
    count_records,
    dataset_sizes,
    summarize_listing,
    list_files,
    read_delimited,
    read_lines,
    read_with_header,
    write_delimited,
)
from tunelens.sources.sidecar import (
    parse_delimited_lines,
    read_with_sidecar,
    schema_from_sidecar,
    sidecar_schema_table,
)

__all__ = [
    "SCHEMAS",
    "count_records",
    "dataset_sizes",
    "summarize_listing",
    "list_files",
    "parse_delimited_lines",
    "read_delimited",
    "read_lines",
    "read_table",
    "read_with_header",
    "read_with_sidecar",
    "schema_from_sidecar",
    "sidecar_schema_table",
    "write_delimited",
]
