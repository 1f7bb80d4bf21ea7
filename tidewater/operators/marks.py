"""High-water marks over ordered snapshots, as one declarative plan.

Loading snapshot k keeps records with id above the mark, then raises the mark
to the largest loaded id.  Because every record that passes the rules and is
above the mark loads, the mark after k is simply

    mark_after(k) = max(mark_before(k), largest id in k that passes the rules)

so the marks are a running maximum over per-snapshot maxima.  That needs one
pass over the pages (one row per snapshot comes out), which reads only the
fields of the load rule, and a window over those few rows; the records then
meet their snapshot's mark through a broadcast join whose build side has
exactly one row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.clean import passes_rules
from tidewater.specs import EntitySpec


def run_time() -> Column:
    """Aggregate over a snapshot's pages: the earliest fetch, truncated to the second."""
    return F.date_trunc("second", F.min("fetched_at"))


def largest_id(spec: EntitySpec) -> Column:
    """Largest id in a page's array that passes the rules, null when none does."""
    fields = ["id", *["price"] * spec.price_rule, *[spec.explode] * bool(spec.explode)]
    # Taking the fields one by one, not the records, lets the scan skip the others.
    records = F.arrays_zip(*[F.col(f"{spec.array}.{name}").alias(name) for name in fields])
    passing = F.filter(records, lambda r: passes_rules(spec, r))
    return F.array_max(F.transform(passing, lambda r: r["id"]))


def snapshot_marks(envelopes: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per snapshot present in ``envelopes``:
    (data_type, snapshot_id, run_ts, snapshot_max, mark_before, mark_after).

    ``snapshot_max`` is the largest id in that snapshot that passes the rules
    (null when none does); marks start at 0.  Snapshots whose pages carry no
    records have a row too.
    """
    base = envelopes.groupBy("snapshot_id").agg(run_time().alias("run_ts"), F.max(largest_id(spec)).alias("snapshot_max"))
    base = base.withColumn("data_type", F.lit(spec.name))
    ordered = Window.partitionBy("data_type").orderBy("snapshot_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return base.select(
        "data_type",
        "snapshot_id",
        "run_ts",
        "snapshot_max",
        F.coalesce(F.max("snapshot_max").over(before), F.lit(0).cast("bigint")).alias("mark_before"),
    ).withColumn(
        "mark_after", F.greatest(F.col("mark_before"), F.coalesce(F.col("snapshot_max"), F.lit(0).cast("bigint")))
    )


def with_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Attach each record's ``mark_before``.

    The marks table has one row per snapshot, so broadcasting it is bounded by
    the number of load runs, not by the data.
    """
    cols = [c for c in marks.columns if c not in ("data_type", "snapshot_max", "mark_after")]
    return records.join(F.broadcast(marks.select(*cols)), "snapshot_id")


def loaded_records(records: DataFrame, marks: DataFrame, spec: EntitySpec) -> DataFrame:
    """Records the incremental load writes: rules pass and id above the mark
    in force when their snapshot was loaded."""
    return with_marks(records, marks).where(
        passes_rules(spec) & F.coalesce(F.col("r.id") > F.col("mark_before"), F.lit(False))
    )
