"""Run-log analytics: duplicates, last success, daily health, schedule gaps.

The run log is append-only, one row per entity per extraction or load.  Its
size grows with the number of runs, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import in_utc
from tidewater.specs import ENTITIES, RUN_LOG

SLOT_SECONDS = 6 * 3600  # the job runs every six hours, at 00:00, 06:00, 12:00 and 18:00 UTC
COLUMNS = RUN_LOG.fieldNames()


def read_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_utc(spark).read.schema(RUN_LOG).parquet(f"{tables_dir}/run_log.parquet")


def entity_names(spark: SparkSession) -> DataFrame:
    """The entity list from the specs (three rows)."""
    return spark.createDataFrame([(s.name,) for s in ENTITIES], "data_type string")


def run_log_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        read_run_log(spark, tables_dir)
        .groupBy(*COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def last_successful_run(log: DataFrame, entities: DataFrame) -> DataFrame:
    """Per entity: latest successful run, success rows, and whether the next
    run is a first run (no success yet)."""
    success = (
        log.where(F.col("status") == F.lit("SUCCESS"))
        .groupBy("data_type")
        .agg(F.max("last_run_timestamp").alias("last_success"), F.count(F.lit(1)).alias("success_rows"))
    )
    return entities.join(success, "data_type", "left").select(
        "data_type",
        "last_success",
        F.coalesce("success_rows", F.lit(0).cast("bigint")).alias("success_rows"),
        (F.coalesce("success_rows", F.lit(0)) == 0).alias("is_first_run"),
    )


def last_successful_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_successful_run(read_run_log(spark, tables_dir), entity_names(spark))


def run_log_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    distinct = read_run_log(spark, tables_dir).distinct()
    status = F.col("status")
    return distinct.groupBy("data_type", F.to_date("run_timestamp").alias("day")).agg(
        F.count(F.when(status == "EXTRACTED", 1)).alias("extracted"),
        F.count(F.when(status == "FAILED", 1)).alias("failed"),
        F.count(F.when(status == "SUCCESS", 1)).alias("succeeded"),
        F.coalesce(F.sum(F.when(status == "EXTRACTED", F.col("records_processed"))), F.lit(0).cast("bigint")).alias(
            "records_extracted"
        ),
    )


def slot_start(ts) -> F.Column:
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SLOT_SECONDS)))


def missing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-hour slots, between the first and last logged slot, in which an
    entity wrote no run-log row."""
    log = read_run_log(spark, tables_dir)
    bounds = log.agg(slot_start(F.min("run_timestamp")).alias("lo"), slot_start(F.max("run_timestamp")).alias("hi"))
    slots = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS"))).alias("slot_start")
    )
    seen = log.select("data_type", slot_start(F.col("run_timestamp")).alias("slot_start")).distinct()
    grid = slots.select(
        "slot_start", F.explode(F.array(*[F.lit(s.name) for s in ENTITIES])).alias("data_type")
    )
    return grid.join(seen, ["data_type", "slot_start"], "left_anti").select("data_type", "slot_start")


# Reference SQL (DuckDB)

RUN_LOG_DUPLICATES_SQL = """
SELECT data_type, run_timestamp, last_run_timestamp, status, records_processed, error_message, count(*) AS copies
FROM run_log GROUP BY ALL HAVING count(*) >= 2
"""

LAST_SUCCESSFUL_RUN_SQL = """
WITH e AS (SELECT unnest(['users', 'products', 'carts']) AS data_type),
s AS (SELECT data_type, max(last_run_timestamp) AS last_success, count(*) AS n FROM run_log WHERE status = 'SUCCESS' GROUP BY 1)
SELECT e.data_type, s.last_success, coalesce(s.n, 0) AS success_rows, coalesce(s.n, 0) = 0 AS is_first_run
FROM e LEFT JOIN s USING (data_type)
"""

RUN_LOG_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log)
SELECT data_type, (run_timestamp AT TIME ZONE 'UTC')::DATE AS day,
       count(*) FILTER (WHERE status = 'EXTRACTED') AS extracted,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       coalesce(sum(records_processed) FILTER (WHERE status = 'EXTRACTED'), 0)::BIGINT AS records_extracted
FROM d GROUP BY ALL
"""

MISSING_RUNS_SQL = """
WITH b AS (SELECT to_timestamp(floor(epoch(min(run_timestamp)) / 21600) * 21600) AS lo,
                  to_timestamp(floor(epoch(max(run_timestamp)) / 21600) * 21600) AS hi FROM run_log),
slots AS (SELECT unnest(generate_series(lo, hi, INTERVAL 6 HOUR)) AS slot_start FROM b),
grid AS (SELECT slot_start, unnest(['users', 'products', 'carts']) AS data_type FROM slots),
seen AS (SELECT DISTINCT data_type, to_timestamp(floor(epoch(run_timestamp) / 21600) * 21600) AS slot_start FROM run_log)
SELECT data_type, slot_start FROM grid
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.data_type = grid.data_type AND seen.slot_start = grid.slot_start)
"""
