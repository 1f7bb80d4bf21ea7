"""Users over time, and spend by what was last seen of users and carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import exact
from tidewater.operators.clean import passes_rules, to_clean_rows
from tidewater.plans.reports import from_line_totals, replaced
from tidewater.sources.feeds import read_feed, unwrap
from tidewater.specs import CARTS, USERS

DETAILS = ["first_name", "last_name", "gender", "age", "street", "city", "postal_code"]


def _best(records: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One record per key, the largest by ``order`` (nulls lowest)."""
    best = F.max_by("r", F.struct(*order)).alias("r")
    return records.groupBy(*keys).agg(best, F.max("fetched_at").alias("fetched_at"))


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = unwrap(read_feed(spark, tables_dir, USERS), USERS).where(passes_rules(USERS))
    return records.withColumns({"id": F.col("r.id"), "updated": F.col("r.updatedAt")})


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version of a user's data; a version ends where the next begins.

    Snapshots without the user change nothing, and going back to earlier
    values is a new version.  A user has at most one row per snapshot here.
    """
    seen = _best(_users(spark, tables_dir), ["snapshot_id", "id"], ["updated", "page_id", "pos"])
    rows = to_clean_rows(seen, USERS, None, keep=("snapshot_id",))
    in_order = Window.partitionBy("user_id").orderBy("snapshot_id")
    data = F.struct(*DETAILS)
    starts = rows.withColumn("changed", F.lag("snapshot_id").over(in_order).isNull() | ~data.eqNullSafe(F.lag(data).over(in_order))).where("changed")
    return starts.select(
        "user_id",
        F.row_number().over(in_order).cast("bigint").alias("version"),
        *DETAILS,
        F.col("snapshot_id").alias("valid_from"),
        F.lead("snapshot_id").over(in_order).alias("valid_to"),
    )


def latest_cart_totals(carts: DataFrame) -> DataFrame:
    """Spend and items per user over each cart's records in the last snapshot that has lines of it.

    The lines are summed inside each record, so that none is copied.
    """
    items = F.aggregate("r.products", F.lit(0).cast("bigint"), lambda so_far, line: so_far + F.coalesce(line["quantity"], F.lit(0)))
    lines = F.size("r.products")
    total = F.col("r.total")
    per_cart = (
        carts.where(passes_rules(CARTS))
        .groupBy(F.col("r.id").alias("cart_id"), "snapshot_id", F.col("r.userId").alias("user_id"))
        .agg(
            F.sum(exact(total) * lines).alias("spent_exact"),
            F.sum(F.when(exact(total).isNull(), total)).alias("spent_odd"),
            F.sum(items).alias("items"),
        )
    )
    newest = per_cart.groupBy("cart_id").agg(F.max("snapshot_id").alias("snapshot_id"))
    latest = per_cart.join(newest, ["cart_id", "snapshot_id"]).where("user_id is not null")
    return latest.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in ("spent_exact", "spent_odd", "items")])


def user_summary_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of spend per user, in which changed and late records count; replaces its table."""
    newest = _best(_users(spark, tables_dir), ["id"], ["snapshot_id", "updated", "page_id", "pos"])
    users = to_clean_rows(newest, USERS, F.current_timestamp())
    carts = unwrap(read_feed(spark, tables_dir, CARTS), CARTS)
    report = from_line_totals(users, latest_cart_totals(carts))
    return replaced(spark, "user_summary_latest", report).orderBy(F.desc("total_spent"), "user_id")
