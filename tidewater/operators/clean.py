"""Cleaning: filter, flatten, rename, explode and stamp records.

All steps are narrow (``where``, ``select``, ``explode``): a clean batch is
built in the same stage as the scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import field, price_passes
from tidewater.specs import EntitySpec


def passes_rules(spec: EntitySpec, record: str | Column = "r") -> Column:
    """The per-record load rule apart from the mark: a positive id, for
    products a price strictly above the threshold, for carts at least one line.

    Ids of 0 or less can never exceed a mark, which starts at 0.
    """
    cond = F.coalesce(field(record, "id") > F.lit(0), F.lit(False))
    if spec.price_rule:
        cond = cond & price_passes(field(record, "price"))
    if spec.explode:
        cond = cond & F.coalesce(F.size(field(record, spec.explode)) > F.lit(0), F.lit(False))
    return cond


def above_mark(mark: Column) -> Column:
    """Strictly above the high-water mark; a null id never passes."""
    return F.coalesce(F.col("r.id") > mark, F.lit(False))


def to_clean_rows(records: DataFrame, spec: EntitySpec, load_ts: Column | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map records (column ``r``) to the clean table's columns.

    For an exploded entity, one row per element of the array (``explode``,
    not ``explode_outer``: an empty or null list gives no row; repeated
    elements are kept).  ``load_ts`` becomes ``load_timestamp``; pass None to
    leave it out.  Columns in ``keep`` are carried in front.
    """
    src = records
    if spec.explode:
        src = records.select("*", F.explode(field("r", spec.explode)).alias("line"))
    cols = []
    for target, path in spec.columns:
        dtype = spec.table_schema[target].dataType
        if path.startswith("line."):
            c = field("line", path[len("line."):])
        else:
            c = field("r", path)
        cols.append(c.cast(dtype).alias(target))
    if load_ts is not None:
        cols.append(load_ts.cast("timestamp").alias("load_timestamp"))
    return src.select(*keep, *cols)


def clean_batch(records: DataFrame, spec: EntitySpec, mark: Column, load_ts: Column | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records above the mark that pass the entity's rules, as clean rows."""
    return to_clean_rows(records.where(passes_rules(spec) & above_mark(mark)), spec, load_ts, keep)
