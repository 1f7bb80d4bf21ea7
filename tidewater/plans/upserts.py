"""Keyed upserts without a high-water mark, so changed records reach the
tables.  Each snapshot is reduced to one record per key (latest updatedAt,
then largest page, then last in its array) with a partial ``max`` aggregate,
then merged into the stored table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.keyed import KeyedTable
from tidewater.operators.clean import passes_rules, to_clean_rows
from tidewater.operators.merge import MergeConflict, latest_per_key, merge_upsert, replace_groups
from tidewater.pipeline import snapshot_plan
from tidewater.session import new_work_dir
from tidewater.sources.feeds import read_feed, unwrap
from tidewater.specs import CARTS, PRODUCTS, USERS, EntitySpec
from tidewater.tables import Warehouse


def snapshot_latest(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """One record per id > 0 (and passing the price rule for products)."""
    keep = records.where(passes_rules(spec))
    return latest_per_key(
        keep.withColumn("id", F.col("r.id")).withColumn("u", F.col("r.updatedAt")),
        "id", ["u", "page_id", "pos"], "r",
    )


def _stored_latest(wh: Warehouse, records: DataFrame, spec: EntitySpec, run_ts: dt.datetime) -> tuple[DataFrame, int]:
    """The latest records as clean rows, and how many records there are.

    They are stored first, since a merge reads its source more than once.
    """
    name = f"latest_{spec.name}"
    count = wh.replace(name, snapshot_latest(records, spec))
    return to_clean_rows(wh.read(name), spec, F.lit(run_ts).cast("timestamp")), count


def _upsert_snapshots(spark: SparkSession, tables_dir: str, spec: EntitySpec, label: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, label))
    table = KeyedTable(wh, spec.table, spec.key, spec.table_schema)
    env = read_feed(spark, tables_dir, spec)
    for k, run_ts in snapshot_plan(spark, tables_dir):
        recs = unwrap(env.where(F.col("snapshot_id") == F.lit(k)), spec)
        source, _ = _stored_latest(wh, recs, spec, run_ts)
        table.merge(source)
    return table.read()


def upsert_latest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_snapshots(spark, tables_dir, USERS, "upsert-users")


def upsert_latest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_snapshots(spark, tables_dir, PRODUCTS, "upsert-products")


def replace_cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot replaces all stored lines of every cart it carries with
    lines; carts with an empty list keep their earlier lines."""
    wh = Warehouse(spark, new_work_dir(spark, "replace-carts"))
    table = KeyedTable(wh, CARTS.table, CARTS.key, CARTS.table_schema)
    env = read_feed(spark, tables_dir, CARTS)
    for k, run_ts in snapshot_plan(spark, tables_dir):
        recs = unwrap(env.where(F.col("snapshot_id") == F.lit(k)), CARTS).where(passes_rules(CARTS))
        table.merge(to_clean_rows(recs, CARTS, F.lit(run_ts).cast("timestamp")), replace_groups)
    return table.read()


def merge_upsert_users_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user records of the newest snapshot merged into a target that
    holds the distinct records of the one before."""
    plan = snapshot_plan(spark, tables_dir)
    (prev, _), (newest, _) = plan[-2], plan[-1]
    env = read_feed(spark, tables_dir, USERS)

    def distinct_rows(k: int) -> DataFrame:
        recs = unwrap(env.where(F.col("snapshot_id") == F.lit(k)), USERS, keep=()).select("r").distinct()
        return to_clean_rows(recs, USERS, None)

    wh = Warehouse(spark, new_work_dir(spark, "merge-pair"))
    wh.replace(USERS.table, distinct_rows(prev))
    target = wh.read(USERS.table)
    try:
        wh.replace(USERS.table, merge_upsert(target, distinct_rows(newest), USERS.key))
    except MergeConflict as conflict:
        logging.getLogger(__name__).warning("merge refused, the target keeps its rows: %s", conflict)
    return wh.read(USERS.table)


# Look-back windows of the timestamp increment, in days, per entity.
LOOKBACK_DAYS = {"users": 30, "products": 30, "carts": 7}


def timestamp_lookback_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental load by ``updatedAt``: each run takes the records updated
    after the previous run time minus the entity's look-back (everything on
    the first run), keeps the newest record per key, and upserts it (carts
    replace their lines).  Returns per run and entity the candidates taken
    and the table size after the run."""
    wh = Warehouse(spark, new_work_dir(spark, "lookback"))
    out = []
    previous = None
    for k, run_ts in snapshot_plan(spark, tables_dir):
        for spec in (USERS, PRODUCTS, CARTS):
            wh.ensure(spec.table, spec.table_schema)
            recs = unwrap(read_feed(spark, tables_dir, spec).where(F.col("snapshot_id") == F.lit(k)), spec)
            if previous is not None:
                since = F.lit(previous).cast("timestamp") - F.expr(f"INTERVAL {LOOKBACK_DAYS[spec.name]} DAYS")
                recs = recs.where(F.coalesce(F.col("r.updatedAt") > since, F.lit(True)))
            source, candidates = _stored_latest(wh, recs, spec, run_ts)
            target = wh.read(spec.table, spec.table_schema)
            merged = replace_groups(target, source, spec.key) if spec.explode else merge_upsert(target, source, spec.key)
            out.append((k, spec.name, candidates, wh.replace(spec.table, merged)))
        previous = run_ts
    return spark.createDataFrame(out, "snapshot_id bigint, data_type string, candidates bigint, target_rows bigint")
