"""Recurring ingest with Structured Streaming.

The stream follows the announcements of complete batches in the raw zone.
``foreachBatch`` loads each feed's batches in the order of their run time,
through the same mark, staging and upsert steps as the batch job, and rebuilds
the reports once per micro-batch.

A batch that can't be loaded is logged as FAILED and set aside with the later
ones of its feed, while the other feeds go on.  It is tried again with every
micro-batch, and a mended copy of it takes its place.

The checkpoint records which announcements were taken.  A micro-batch that is
replayed after a failure changes nothing, because the mark comes from the
stored table, a batch counts in it wholly or not at all, and log rows are
written once per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.pipeline import Pipeline, snapshot_feeds, snapshot_plan
from tidewater.sources.landing import land_envelopes, read_landed
from tidewater.specs import ENTITIES, EntitySpec

PUBLISHED = "data_type string, path string"
LOADED = "data_type string, run_timestamp timestamp, epoch bigint, rows_loaded bigint"
WAITING = "waiting_batches"
BATCH_LOADS = "batch_loads"


def raw_zone_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Complete landed batches as a stream of (data_type, path)."""
    reader = spark.readStream.schema(PUBLISHED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(f"{raw_root}/published")


def run_time(path: str) -> dt.datetime:
    """Run time of a landed batch, from the label in its folder's name."""
    stamp = re.search(r"/batch=[a-z]+_(\d{8}_\d{6})", path)[1]
    return dt.datetime.strptime(stamp, "%Y%m%d_%H%M%S").replace(tzinfo=dt.timezone.utc)


def _rows_of_run(pipe: Pipeline, spec: EntitySpec, run_ts: dt.datetime) -> int:
    return pipe.wh.read(spec.table).where(F.col("load_timestamp") == F.lit(run_ts).cast("timestamp")).count()


def apply_micro_batch(pipe: Pipeline, batch: DataFrame, epoch: int = 0, reports: bool = True) -> None:
    """Load the announced batches and those set aside, each feed's in order.

    A feed stops at the first batch that fails; the rest of it waits.
    """
    with pipe.lease():
        pipe.setup()
        pipe.wh.ensure(WAITING, T.StructType.fromDDL(PUBLISHED))
        pipe.wh.ensure(BATCH_LOADS, T.StructType.fromDDL(LOADED))
        aside, announced = pipe.wh.read(WAITING).collect(), batch.distinct().collect()  # one row per landed folder
        log, loads, waiting = [], [], []
        for spec in ENTITIES:
            # A copy that landed later takes the place of an earlier one of the same run.
            paths = [r["path"] for rows in (aside, announced) for r in rows if r["data_type"] == spec.name]
            queue = {run_time(path): path for path in sorted(paths, key=lambda p: (len(p), p))}
            for run_ts, path in sorted(queue.items()):
                if waiting and waiting[-1][0] == spec.name:
                    waiting.append((spec.name, path))
                    continue
                try:
                    mark, clean = pipe.transform(spec, read_landed(pipe.spark, path, spec.to_load), run_ts)
                    # Nothing is left to load when the micro-batch is replayed, so the stored rows count.
                    rows = pipe.load(spec, clean, mark) or _rows_of_run(pipe, spec, run_ts)
                    log.append((spec.name, run_ts, run_ts, "SUCCESS", rows, None))
                    loads.append((spec.name, run_ts, epoch, rows))
                except Exception as exc:  # the other feeds go on
                    log.append((spec.name, run_ts, run_ts, "FAILED", 0, f"load: {exc}"))
                    waiting.append((spec.name, path))
        pipe.log(log, f"epoch{epoch}")
        pipe.wh.append(BATCH_LOADS, pipe.spark.createDataFrame(loads, LOADED), f"epoch{epoch}")
        if aside or waiting:
            pipe.wh.replace(WAITING, pipe.spark.createDataFrame(waiting, PUBLISHED))
        if reports and log:
            pipe.refresh_reports()


def start_ingest(
    spark: SparkSession,
    pipe: Pipeline,
    raw_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest; ``available_now`` processes what has landed and
    stops, ``processing_time`` (e.g. '6 hours') runs on a schedule."""
    stream = raw_zone_stream(spark, raw_root, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: apply_micro_batch(pipe, df, epoch)).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def land_snapshot(spark: SparkSession, tables_dir: str, raw_root: str, snapshot_id: int, run_ts, first: bool, entities: tuple[EntitySpec, ...] = ENTITIES, mended: bool = False) -> dict[str, str]:
    """Land one snapshot of the feeds into the raw zone (the extract step), as
    the scheduled job does before loading; returns each feed's folder."""
    from tidewater.functions.columns import batch_label, load_kind

    row = spark.range(1).select(
        batch_label(F.lit(run_ts).cast("timestamp"), F.lit(first)).alias("label"),
        load_kind(F.lit(first)).alias("kind"),
    ).first()
    feeds = snapshot_feeds(spark, tables_dir, snapshot_id)
    return {s.name: land_envelopes(feeds[s.name], s, raw_root, row["kind"], row["label"], mended)[0] for s in entities}


def run_stream(spark: SparkSession, tables_dir: str, work_dir: str, stop_after: int | None = None) -> Pipeline:
    """Land every snapshot and ingest with the stream.  With ``stop_after``,
    the stream processes the snapshots up to it, stops, and is restarted on
    the same checkpoint for the rest."""
    pipe = Pipeline(spark, work_dir)
    raw_root, checkpoint = f"{work_dir}/raw", f"{work_dir}/checkpoints/ingest"
    plan = snapshot_plan(spark, tables_dir)
    first_part = [p for p in plan if stop_after is None or p[0] <= stop_after]
    rest = [p for p in plan if stop_after is not None and p[0] > stop_after]
    for i, (k, ts) in enumerate(first_part):
        land_snapshot(spark, tables_dir, raw_root, k, ts, first=(i == 0))
    start_ingest(spark, pipe, raw_root, checkpoint).awaitTermination()
    if rest:
        for k, ts in rest:
            land_snapshot(spark, tables_dir, raw_root, k, ts, first=False)
        start_ingest(spark, pipe, raw_root, checkpoint).awaitTermination()
    return pipe
