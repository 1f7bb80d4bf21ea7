"""Keyed upsert without a table format.

``merge_upsert`` follows SQL MERGE rules on one key: a target row matched by a
source row takes every non-key column from it, unmatched source rows are
inserted, other target rows stay, nothing is deleted, and null keys never
match.  Several source rows matching one target row is an error, raised
before anything is written.

One full outer join on the key gives the result.  The check for conflicts
reads the source once more, so store a costly source first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MergeConflict(ValueError):
    """Several source rows match one target row."""


def multi_match_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source keys with more than one distinct row that exist in the target.

    Identical source copies are a single row for MERGE purposes only when the
    caller de-duplicates them first; here every source row counts.
    """
    repeated = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return repeated.join(target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def check_no_multi_match(target: DataFrame, source: DataFrame, key: str) -> None:
    bad = multi_match_keys(target, source, key).limit(5).collect()
    if bad:
        raise MergeConflict(f"several source rows match target rows on {key}: {[r[key] for r in bad]}")


def merge_upsert(target: DataFrame, source: DataFrame, key: str, check: bool = True) -> DataFrame:
    """The merged table (lazy).  Columns follow the target's order."""
    if check:
        check_no_multi_match(target, source, key)
    old = target.select(F.struct(*target.columns).alias("old"))
    new = source.select(F.struct(*target.columns).alias("new"))
    joined = old.join(new, F.col("old")[key] == F.col("new")[key], "full")
    return joined.select(F.coalesce("new", "old").alias("row")).select("row.*")


def replace_groups(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Every target row whose key appears in the source is dropped, then all
    source rows are added (a cart's lines replaced as a whole)."""
    cols = target.columns
    src = source.select(*cols)
    kept = target.join(src.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return kept.select(*cols).unionByName(src)


def latest_per_key(df: DataFrame, key: str, order_cols: list[str], value_col: str) -> DataFrame:
    """One row per non-null key: the one with the largest ``order_cols``
    tuple (nulls lowest).  A ``max`` over a struct aggregates partially on the
    map side, so a hot key costs no more than any other."""
    best = F.max(F.struct(*[F.col(c) for c in order_cols], F.col(value_col).alias("_v")))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_best")).select(key, F.col("_best._v").alias(value_col))
