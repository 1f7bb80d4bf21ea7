"""Column contract checks: every declared column of a clean table is required."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RequiredColumnsError(ValueError):
    """A required column holds nulls and the load runs in strict mode."""


def null_counts(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """One row per column: (table_name, column_name, null_count), from a single
    aggregate pass over the table."""
    cols = columns or df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def enforce_required(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strict mode: the same rows, but any null in a required column aborts
    the job that writes them (``raise_error`` inside the plan)."""
    cols = columns or df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.where(
        F.when(any_null, F.raise_error(F.lit("null in a required column"))).otherwise(F.lit(True))
    )
