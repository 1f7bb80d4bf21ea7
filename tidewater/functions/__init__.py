"""Column functions built from Spark's built-in expressions (no Python UDFs)."""

from tidewater.functions.columns import (
    as_double,
    batch_label,
    exact,
    field,
    flatten_struct,
    line_amount,
    price_passes,
)

__all__ = ["as_double", "batch_label", "exact", "field", "flatten_struct", "line_amount", "price_passes"]
