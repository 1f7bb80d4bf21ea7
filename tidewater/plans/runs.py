"""Jobs that run the write pipeline over the feed tables.

Each job takes a fresh folder below the session's checkpoint root, runs the
scheduled job once per snapshot there, and returns what it wrote, read back
from the stored tables.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.checks import null_counts
from tidewater.pipeline import RUN_LOG_TABLE, EntityRun, Pipeline, run_all_snapshots, snapshot_feeds, snapshot_plan
from tidewater.plans.state import loaded_tables, table_rows
from tidewater.session import new_work_dir
from tidewater.sources.feeds import record_count
from tidewater.sources.landing import landed_batches, read_landed, read_raw_zone
from tidewater.specs import CARTS, ENTITIES, PRODUCTS, REPORT_TABLES, USERS


def _pipeline(spark: SparkSession, tables_dir: str, label: str, **kw) -> Pipeline:
    return run_all_snapshots(spark, tables_dir, new_work_dir(spark, label), **kw)


def etl_run_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipe = _pipeline(spark, tables_dir, "etl")
    return pipe.manifest().select("snapshot_id", "data_type", "records_seen", "rows_loaded", "status")


def extract_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipe = _pipeline(spark, tables_dir, "extract", reports=False)
    return pipe.manifest().select(
        "snapshot_id", "data_type", "pages", F.col("records_seen").alias("records"), "is_first_run", "batch_label"
    )


def land_raw_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed envelopes read back from the raw zone."""
    pipe = _pipeline(spark, tables_dir, "land", reports=False)
    parts = [
        read_raw_zone(spark, pipe.raw_root, spec.only()).select(
            F.lit(spec.name).alias("data_type"), "snapshot_id", "page_id", "load_kind",
            record_count(spec).alias("records"),
        )
        for spec in ENTITIES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def append_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipe = _pipeline(spark, tables_dir, "runlog", reports=False)
    return pipe.wh.read(RUN_LOG_TABLE)


def _table_counts(pipe: Pipeline) -> dict[str, int]:
    return {spec.name: pipe.wh.count(spec.table) for spec in ENTITIES}


def replay_snapshot_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the newest snapshot again after the full load; nothing changes."""
    pipe = _pipeline(spark, tables_dir, "replay", reports=False)
    before = _table_counts(pipe)
    newest, _ = snapshot_plan(spark, tables_dir)[-1]
    replay_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    pipe.run_snapshot(snapshot_feeds(spark, tables_dir, newest), newest, replay_ts, reports=False)
    after = _table_counts(pipe)
    rows = [(n, before[n], after[n], after[n] - before[n]) for n in before]
    return spark.createDataFrame(rows, "data_type string, rows_before bigint, rows_after bigint, rows_added bigint")


def backfill(spark: SparkSession, raw_root: str, work_dir: str) -> Pipeline:
    """Rebuild every clean table and report from landed raw files alone:
    batches are replayed in snapshot order into an empty warehouse."""
    pipe = Pipeline(spark, work_dir)
    pipe.setup()
    landed = []
    for i, spec in enumerate(ENTITIES):
        for path in landed_batches(spark, raw_root, spec):
            run_ts = read_landed(spark, path, spec).agg(F.date_trunc("second", F.min("fetched_at"))).first()[0]
            if run_ts is not None:
                landed.append((run_ts, i, path))
    for run_ts, i, path in sorted(landed):
        mark, batch = pipe.transform(ENTITIES[i], read_landed(spark, path, ENTITIES[i].to_load), run_ts)
        pipe.load(ENTITIES[i], batch, mark)
    pipe.refresh_reports()
    return pipe


def backfill_from_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    original = _pipeline(spark, tables_dir, "backfill-source", reports=False)
    rebuilt = backfill(spark, original.raw_root, new_work_dir(spark, "backfill"))
    names = [s.table for s in ENTITIES] + list(REPORT_TABLES)
    return spark.createDataFrame([(n, rebuilt.wh.count(n)) for n in names], "table_name string, rows bigint")


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipe = _pipeline(spark, tables_dir, "incremental", reports=False)
    loaded = {}
    for r in pipe.runs:
        loaded[r.data_type] = loaded.get(r.data_type, 0) + r.rows_loaded
    rows = [
        (spec.name, loaded.get(spec.name, 0), pipe.wh.max_key(spec.table, spec.key), pipe.wh.count(spec.table))
        for spec in ENTITIES
    ]
    return spark.createDataFrame(rows, "data_type string, rows_loaded bigint, final_mark bigint, target_rows bigint")


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs of every snapshot at the same time, as a retry beside a slow
    run gives; what they add together, and how many of them add anything."""
    work_dir, start, rows = new_work_dir(spark, "overlap"), threading.Barrier(2), []

    def run(snapshot_id: int, run_ts: dt.datetime) -> list[EntityRun]:
        pipe = Pipeline(spark, work_dir)
        start.wait()
        return pipe.run_snapshot(snapshot_feeds(spark, tables_dir, snapshot_id), snapshot_id, run_ts, reports=False)

    with ThreadPoolExecutor(2) as both:
        for snapshot_id, run_ts in snapshot_plan(spark, tables_dir):
            for runs in zip(*both.map(run, [snapshot_id] * 2, [run_ts] * 2)):
                added = [r.rows_loaded for r in runs]
                rows.append((snapshot_id, runs[0].data_type, sum(added), sum(n > 0 for n in added)))
    return spark.createDataFrame(rows, "snapshot_id bigint, data_type string, rows_added bigint, adding_runs bigint")


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per entity plus a grand total (data_type null)."""
    pipe = _pipeline(spark, tables_dir, "summary", reports=False)
    return pipe.manifest().rollup("data_type").agg(F.sum("rows_loaded").alias("records_loaded"))


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipe = _pipeline(spark, tables_dir, "initial", upto=snapshot_plan(spark, tables_dir)[0][0], reports=False)
    return pipe.manifest().select("data_type", "rows_loaded")


def stage_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staging_carts after staging the newest snapshot's batch on top of the
    earlier loads."""
    plan = snapshot_plan(spark, tables_dir)
    newest, run_ts = plan[-1]
    pipe = _pipeline(spark, tables_dir, "stage", upto=plan[-2][0] if len(plan) > 1 else 0, reports=False, entities=(CARTS,))
    pipe.setup()
    env = snapshot_feeds(spark, tables_dir, newest)["carts"]
    mark, batch = pipe.transform(CARTS, env, run_ts)
    if not batch.isEmpty():
        pipe.wh.replace(CARTS.staging_table, batch)
    return pipe.wh.read(CARTS.staging_table)


def _load_table(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    pipe = _pipeline(spark, tables_dir, spec.name, reports=False, entities=(spec,))
    return pipe.wh.read(spec.table)


def load_users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_table(spark, tables_dir, USERS)


def load_products_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_table(spark, tables_dir, PRODUCTS)


def load_carts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_table(spark, tables_dir, CARTS)


def refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fully loaded clean tables, then rebuild the three reports
    from them in order."""
    pipe = Pipeline(spark, new_work_dir(spark, "reports"))
    for name, load in loaded_tables(spark, tables_dir).items():
        pipe.wh.replace(load.spec.table, table_rows(load))
    done = pipe.refresh_reports()
    return spark.createDataFrame([(d["report_name"], d["rows"]) for d in done], "report_name string, rows bigint")


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per required column of the three clean tables after the full load."""
    parts = [null_counts(table_rows(load), load.spec.table) for load in loaded_tables(spark, tables_dir).values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
