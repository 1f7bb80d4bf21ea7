"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.specs import PRICE_THRESHOLD

# Money is stored as double but summed as decimals: the sum is exact and does
# not depend on how rows are partitioned.


def field(base: str | Column, path: str) -> Column:
    """Dotted field path below a struct column, e.g. ``address.city``."""
    c = F.col(base) if isinstance(base, str) else base
    for part in path.split("."):
        c = c.getField(part)
    return c


def flatten_struct(df: DataFrame, column: str, sep: str = ".") -> DataFrame:
    """Replace a struct column by one column per leaf field, at any depth.

    Names join the path with ``sep``; arrays stay whole.  Built as one
    ``select`` so the optimizer prunes unused leaves.
    """
    schema = df.schema[column].dataType
    leaves: list[Column] = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, path + [f.name])
        else:
            leaves.append(field(column, ".".join(path)).alias(sep.join(path)))

    walk(schema, [])
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, *leaves)


def price_passes(price: Column, threshold: float = PRICE_THRESHOLD) -> Column:
    """Strictly above the threshold.  Null and NaN fail (Spark orders NaN above
    every number, so it needs its own test)."""
    return F.coalesce((price > F.lit(threshold)) & ~F.isnan(price), F.lit(False))


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact(c: Column) -> Column:
    """A finite double amount as a decimal; NaN and infinities give null."""
    return F.when(_finite(c), c.try_cast("decimal(22,6)"))


def as_double(c: Column) -> Column:
    return c.cast("double")


def line_amount(price: Column, quantity: Column) -> Column:
    """price * quantity as a decimal; a null price or quantity counts 0."""
    return F.coalesce(exact(price) * quantity, F.lit(0).cast("decimal(38,6)"))


def batch_label(run_ts: Column, is_first_run: Column) -> Column:
    """``baseline_`` or ``incremental_`` followed by the run time as
    yyyyMMdd_HHmmss (session zone, UTC)."""
    kind = F.when(is_first_run, F.lit("baseline")).otherwise(F.lit("incremental"))
    return F.concat(kind, F.lit("_"), F.date_format(run_ts, "yyyyMMdd_HHmmss"))


def load_kind(is_first_run: Column) -> Column:
    return F.when(is_first_run, F.lit("baseline")).otherwise(F.lit("incremental"))
