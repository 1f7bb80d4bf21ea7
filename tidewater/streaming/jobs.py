"""Streaming jobs over the feed, run-log and response tables.

Each job works in a fresh folder below the checkpoint root (tables, raw zone
and stream checkpoints) and returns the final state read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.pipeline import Pipeline, snapshot_plan
from tidewater.plans.runlog import read_run_log
from tidewater.session import new_work_dir
from tidewater.sources.responses import with_parse_status
from tidewater.specs import ENTITIES, RAW_RESPONSES, RUN_LOG
from tidewater.streaming.ingest import land_snapshot, run_stream, start_ingest
from tidewater.tables import Warehouse


def _table_glob(tables_dir: str, name: str) -> str:
    """Stream source path for a table stored as ``<name>.parquet`` (a file or
    a folder of parts): the glob lets the file source list it either way."""
    return f"{tables_dir}/{name}.parque[t]"


def recurring_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipe = run_stream(spark, tables_dir, new_work_dir(spark, "stream"))
    return pipe.wh.read("carts_table").drop("load_timestamp")


def streaming_cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipe = run_stream(spark, tables_dir, new_work_dir(spark, "stream-carts"))
    return pipe.wh.read("carts_table").drop("load_timestamp")


def streaming_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipe = run_stream(spark, tables_dir, new_work_dir(spark, "stream-categories"))
    return pipe.wh.read("category_summary").drop("last_updated")


def streaming_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipe = run_stream(spark, tables_dir, new_work_dir(spark, "stream-users"))
    return pipe.wh.read("user_summary").drop("last_updated")


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop after the second snapshot, restart on the same checkpoint, and
    report the final size and mark of each table."""
    plan = snapshot_plan(spark, tables_dir)
    stop_after = plan[min(1, len(plan) - 1)][0]
    pipe = run_stream(spark, tables_dir, new_work_dir(spark, "restart"), stop_after=stop_after)
    rows = [(s.name, pipe.wh.count(s.table), pipe.wh.max_key(s.table, s.key)) for s in ENTITIES]
    return spark.createDataFrame(rows, "data_type string, rows bigint, max_id bigint")


def six_hour_schedule_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest on a six-hour processing-time trigger.  Its first trigger
    fires at start and takes everything landed so far in one micro-batch (no
    per-interval backfill); the job then stops the query and reports the
    table sizes."""
    work = new_work_dir(spark, "schedule")
    pipe = Pipeline(spark, work)
    plan = snapshot_plan(spark, tables_dir)
    for i, (k, ts) in enumerate(plan):
        land_snapshot(spark, tables_dir, f"{work}/raw", k, ts, first=(i == 0))
    query = start_ingest(spark, pipe, f"{work}/raw", f"{work}/checkpoints/ingest", processing_time="6 hours")
    try:
        # The first trigger fires at start; wait for its micro-batch only.
        while query.isActive and not any(p.get("batchId", -1) >= 0 for p in query.recentProgress):
            query.awaitTermination(1)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()
    rows = [(s.name, pipe.wh.count(s.table), pipe.wh.max_key(s.table, s.key)) for s in ENTITIES]
    return spark.createDataFrame(rows, "data_type string, rows bigint, max_id bigint")


def streaming_run_log_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts per (entity, status) of a run log read as a stream;
    the complete aggregate is written to a table after every micro-batch."""
    work = new_work_dir(spark, "runlog-stream")
    wh = Warehouse(spark, f"{work}/warehouse")
    stream = spark.readStream.schema(RUN_LOG).parquet(_table_glob(tables_dir, "run_log"))
    counts = stream.groupBy("data_type", "status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("records_processed"), F.lit(0).cast("bigint")).alias("records"),
    )
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _id: wh.replace("run_log_status_counts", df))
        .option("checkpointLocation", f"{work}/checkpoints/runlog")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.read("run_log_status_counts")


def streaming_response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses as a stream: bad ones appended to a quarantine table, good
    ones counted; per-batch tallies are appended and summed at the end.  A
    replayed micro-batch finds its parts complete and adds nothing."""
    work = new_work_dir(spark, "responses-stream")
    wh = Warehouse(spark, f"{work}/warehouse")
    stream = spark.readStream.schema(RAW_RESPONSES).parquet(_table_glob(tables_dir, "raw_responses"))

    def put(name: str, batch_id: int, rows: DataFrame) -> None:
        wh.ensure(name, rows.schema)
        wh.append(name, rows, f"batch{batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = with_parse_status(batch).persist()
        try:
            put("quarantine", batch_id, status.where(~F.col("ok")).select(*RAW_RESPONSES.fieldNames(), "reason"))
            tallies = status.groupBy("data_type").agg(
                F.count(F.when(F.col("ok"), 1)).alias("ok_responses"),
                F.count(F.when(~F.col("ok"), 1)).alias("quarantined"),
                F.coalesce(F.sum(F.when(F.col("ok"), F.col("record_count"))), F.lit(0).cast("bigint")).alias("records"),
            )
            put("response_tallies", batch_id, tallies)
        finally:
            status.unpersist()

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoints/responses")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.read("response_tallies").groupBy("data_type").agg(
        F.sum("ok_responses").alias("ok_responses"),
        F.sum("quarantined").alias("quarantined"),
        F.sum("records").alias("records"),
    )


def run_log_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the streaming status counts."""
    return read_run_log(spark, tables_dir).groupBy("data_type", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("records_processed"), F.lit(0).cast("bigint")).alias("records")
    )


STREAMING_RUN_LOG_STATUS_COUNTS_SQL = """
SELECT data_type, status, count(*) AS rows, coalesce(sum(records_processed), 0)::BIGINT AS records
FROM run_log GROUP BY ALL
"""

STREAMING_RESPONSE_QUARANTINE_SQL = """
WITH s AS (
  SELECT data_type,
         coalesce(http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT', false) AS ok,
         body
  FROM raw_responses)
SELECT data_type, count(*) FILTER (WHERE ok) AS ok_responses, count(*) FILTER (WHERE NOT ok) AS quarantined,
       coalesce(sum(CASE WHEN ok AND json_type(body::JSON -> data_type) = 'ARRAY'
                         THEN json_array_length(body::JSON -> data_type) ELSE 0 END), 0)::BIGINT AS records
FROM s GROUP BY data_type
"""
