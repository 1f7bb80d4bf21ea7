"""Loads that are killed, repeated or split give what one clean run gives."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.pipeline import Pipeline, snapshot_feeds, snapshot_plan
from tidewater.session import new_work_dir
from tidewater.sources.responses import with_parse_status
from tidewater.specs import CARTS, ENTITIES, RAW_RESPONSES
from tidewater.streaming.ingest import land_snapshot, start_ingest


def test_half_written_append_is_not_seen(spark, data_root):
    tables, pipe = f"{data_root}/sf0.001", Pipeline(spark, new_work_dir(spark, "killed"))
    plan = snapshot_plan(spark, tables)
    pipe.run_snapshot(snapshot_feeds(spark, tables, plan[0][0]), *plan[0], reports=False)
    first = pipe.wh.read(CARTS.table)
    # A killed job leaves files of its largest ids but no marker.
    newest = pipe.wh.current_paths(CARTS.table)[0]
    lost = first.withColumn("cart_id", F.col("cart_id") + 10**12)
    lost.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{newest}-killed")
    assert pipe.wh.count(CARTS.table) == first.count()
    assert pipe.wh.max_key(CARTS.table, CARTS.key) < 10**12


def test_a_run_can_be_repeated(spark, data_root):
    tables, pipe = f"{data_root}/sf0.001", Pipeline(spark, new_work_dir(spark, "repeated"))
    plan = snapshot_plan(spark, tables)
    for snapshot_id, run_ts in plan[:2]:
        pipe.run_snapshot(snapshot_feeds(spark, tables, snapshot_id), snapshot_id, run_ts, reports=False)
    counts = [pipe.wh.count(s.table) for s in ENTITIES]
    again = pipe.run_snapshot(snapshot_feeds(spark, tables, plan[1][0]), *plan[1], reports=False)
    assert [(r.status, r.rows_loaded) for r in again] == [("SUCCESS", 0)] * 3
    assert [pipe.wh.count(s.table) for s in ENTITIES] == counts


def test_stream_takes_split_landings_whole(spark, data_root):
    tables, work = f"{data_root}/sf0.001", new_work_dir(spark, "split")
    batch, stream = Pipeline(spark, f"{work}/batch"), Pipeline(spark, f"{work}/stream")
    plan = snapshot_plan(spark, tables)[:2]
    for i, (snapshot_id, run_ts) in enumerate(plan):
        batch.run_snapshot(snapshot_feeds(spark, tables, snapshot_id), snapshot_id, run_ts, reports=False)
        land_snapshot(spark, tables, f"{work}/raw", snapshot_id, run_ts, first=i == 0)
    start_ingest(spark, stream, f"{work}/raw", f"{work}/checkpoint", max_files_per_trigger=1).awaitTermination()
    for spec in ENTITIES:
        assert stream.wh.count(spec.table) == batch.wh.count(spec.table)


def test_named_parts_are_added_once(spark):
    pipe = Pipeline(spark, new_work_dir(spark, "parts"))
    pipe.wh.ensure("t", spark.range(0).schema)
    assert [pipe.wh.append("t", spark.range(3), "batch0") for _ in range(2)] == [3, 0]
    assert pipe.wh.count("t") == 3


def test_only_one_complete_object_is_a_body(spark):
    bodies = {'{"users": [1]}]': False, '{"users": [1]}] garbage': False, "{'users': [1]}": False, "NaN": False, '{"users": [NaN]}': False, "{}": True, '{"users": []} \n': True}
    rows = [(i, "users", "u", dt.datetime(2026, 6, 1), 200, body, None) for i, body in enumerate(bodies)]
    found = with_parse_status(spark.createDataFrame(rows, RAW_RESPONSES)).orderBy("response_id").collect()
    assert {r["body"]: r["ok"] for r in found} == bodies
