"""Column expressions shared by the operators.  All are native Spark expressions."""

from tunelens.functions.columns import (
    dataset_of_path,
    discounted_gain,
    extract_fixed_width,
    is_decimal_text,
    row_fraction,
    unwrap_key,
)

__all__ = [
    "dataset_of_path",
    "discounted_gain",
    "extract_fixed_width",
    "is_decimal_text",
    "row_fraction",
    "unwrap_key",
]
