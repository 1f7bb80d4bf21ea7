"""Merge rules, the write pipeline against the declarative load, replays,
streaming restarts and the approximate sketches."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators.merge import MergeConflict, merge_upsert, replace_groups
from tidewater.pipeline import run_all_snapshots, snapshot_feeds, snapshot_plan
from tidewater.plans import approx
from tidewater.plans.state import loaded_tables, table_rows
from tidewater.session import new_work_dir
from tidewater.streaming.ingest import run_stream

KV = "k bigint, v string"

MERGE_CASES = [
    ([(1, "a"), (2, "b")], [(2, "x"), (3, "y")], [(1, "a"), (2, "x"), (3, "y")]),
    ([(1, "a")], [(1, None)], [(1, None)]),
    ([(1, "a")], [(2, "x"), (2, "y")], [(1, "a"), (2, "x"), (2, "y")]),
    ([(1, "a"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x")]),
    ([(None, "a")], [(None, "x")], [(None, "a"), (None, "x")]),
    ([(1, "a")], [], [(1, "a")]),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("target,source,expected", MERGE_CASES)
def test_merge_upsert_rules(spark, target, source, expected):
    t = spark.createDataFrame(target, KV)
    s = spark.createDataFrame(source, KV)
    assert _sorted(merge_upsert(t, s, "k").collect()) == _sorted(expected)


def test_merge_refuses_several_source_rows_for_one_target_row(spark):
    t = spark.createDataFrame([(1, "a")], KV)
    s = spark.createDataFrame([(1, "x"), (1, "y")], KV)
    with pytest.raises(MergeConflict):
        merge_upsert(t, s, "k")


def test_replace_groups_replaces_whole_carts(spark):
    t = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], KV)
    s = spark.createDataFrame([(1, "x")], KV)
    assert _sorted(replace_groups(t, s, "k").collect()) == [(1, "x"), (2, "c")]


def _tables_equal(a, b):
    a, b = a.drop("load_timestamp"), b.drop("load_timestamp")
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_write_pipeline_equals_declarative_load_and_replay_is_noop(spark, small):
    pipe = run_all_snapshots(spark, small, new_work_dir(spark, "test-pipe"), reports=True)
    plan = loaded_tables(spark, small)
    for name, load in plan.items():
        assert _tables_equal(pipe.wh.read(load.spec.table), table_rows(load)), name
    before = {n: pipe.wh.count(l.spec.table) for n, l in plan.items()}
    newest, ts = snapshot_plan(spark, small)[-1]
    pipe.run_snapshot(snapshot_feeds(spark, small, newest), newest, ts.replace(year=ts.year + 1), reports=False)
    assert before == {n: pipe.wh.count(l.spec.table) for n, l in plan.items()}
    statuses = {r.status for r in pipe.runs}
    assert statuses == {"SUCCESS"}
    first_flags = [r.is_first_run for r in pipe.runs if r.data_type == "users"]
    assert first_flags[0] and not any(first_flags[1:])


def test_user_summary_sorted_by_spend_then_id(spark, small):
    from tidewater.plans.reports import user_summary_job

    rows = user_summary_job(spark, small).collect()
    keys = [(-r["total_spent"], r["user_id"]) for r in rows]
    assert keys == sorted(keys)


def test_stream_restart_equals_batch_load(spark, small):
    plan = loaded_tables(spark, small)
    uninterrupted = run_stream(spark, small, new_work_dir(spark, "test-stream"))
    restarted = run_stream(spark, small, new_work_dir(spark, "test-restart"), stop_after=2)
    for name, load in plan.items():
        assert _tables_equal(uninterrupted.wh.read(load.spec.table), table_rows(load)), name
        assert _tables_equal(restarted.wh.read(load.spec.table), table_rows(load)), name


def test_approx_buyers_within_five_percent(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    t = loaded_tables(spark, tables_dir)
    products, carts = table_rows(t["products"]), table_rows(t["carts"])
    est = {r["category"]: r["buyers"] for r in approx.approx_distinct_buyers(products, carts).collect()}
    exact = {
        r["category"]: r["n"]
        for r in carts.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    good = sum(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    assert good >= 0.95 * len(exact)
