"""Page loads, histories, baskets, lags and field types on small rows made up for the test."""

import datetime as dt
import json
from collections import Counter
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tidewater.pipeline import RUN_LOG_TABLE, Pipeline
from tidewater.plans import baskets, history, lag, pages, reports
from tidewater.plans.state import loaded_tables, table_rows
from tidewater.plans.upserts import upsert_latest_users
from tidewater.session import new_work_dir
from tidewater.sources.field_types import field_types
from tidewater.specs import PAGE_FETCHES, RAW_RESPONSES

NOON = dt.datetime(2026, 6, 1, 12)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def fetches(spark, rows):
    """Rows of (feed, kind, skip, status, body)."""
    return spark.createDataFrame([(i, f, k, s, "u", NOON + dt.timedelta(seconds=i), code, body, None) for i, (f, k, s, code, body) in enumerate(rows)], PAGE_FETCHES)


def page(kind, records, total):
    return json.dumps({kind: records, "total": total})


def test_incomplete_feeds_fail_alone(spark):
    user, cart = {"id": 7, "age": 3.0}, {"id": 2, "userId": 7, "total": 5.5, "products": [{"id": 1, "price": 5.5, "quantity": 1.0}] * 2}
    rows = [
        (1, "users", 0, 200, page("users", [user, {"id": 0}, None], 31)),
        (1, "users", 30, 500, None),
        (1, "users", 30, 200, page("users", [user], 31)),
        (1, "users", 60, 200, page("users", [{"id": 9}], 31)),
        (2, "users", 0, 200, page("users", [{"id": 8}], 31)),
        (3, "carts", 0, 200, page("carts", [{"id": 1}], 1)),
        (3, "carts", 0, 200, page("carts", [cart], 1)),
        (4, "products", 0, 200, page("products", {}, 1)),
        (5, "products", 0, 200, page("products", [], 0)),
        (6, "products", 0, 200, page("products", [{"id": 1}], "1")),
        (7, "products", 0, 200, page("products", [{"id": 1}], 1) + "]"),
    ]
    pipe = Pipeline(spark, new_work_dir(spark, "test-pages"))
    got = pages.load_pages(pipe, fetches(spark, rows), NOON.replace(tzinfo=dt.timezone.utc)).orderBy("feed_id").collect()
    assert [tuple(r)[2:] for r in got] == [
        (2, 0, "SUCCESS", 4, 2), (2, 1, "FAILED", 0, 0), (1, 0, "SUCCESS", 1, 2), (None, None, "FAILED", 0, 0),
        (1, 0, "SUCCESS", 0, 0), (None, None, "FAILED", 0, 0), (None, None, "FAILED", 0, 0),
    ]
    log = Counter(r["status"] for r in pipe.wh.read(RUN_LOG_TABLE).collect())
    assert log == {"EXTRACTED": 3, "SUCCESS": 3, "FAILED": 4}
    assert pipe.null_counts["users"]["first_name"] == 2 and pipe.null_counts["users"]["age"] == 0
    assert [r["total_spent"] for r in pipe.wh.read("user_summary").collect()] == [11.0, 11.0]


def test_assembled_records_keep_their_text(spark):
    record = {"id": 5, "address": {"city": "Zürich"}, "odd": [1.50, None]}
    whole = fetches(spark, [(1, "users", 0, 200, page("users", [record, record], 2))])
    found = pages.page_records(pages.complete_pages(*pages.planned_pages(whole))).collect()
    assert [(r["place"], json.loads(r["record"])) for r in sorted(found)] == [(0, record), (1, record)]


def test_open_versions_are_the_upserted_users(spark, tables):
    versions = history.user_history(spark, tables)
    columns = ["user_id", *history.DETAILS]
    kept, upserted = versions.where("valid_to is null").select(columns), upsert_latest_users(spark, tables).select(columns)
    assert kept.exceptAll(upserted).isEmpty() and upserted.exceptAll(kept).isEmpty()
    steps = {}
    for r in versions.orderBy("user_id", "version").collect():
        before = steps.get(r["user_id"])
        assert r["version"] == (before["version"] + 1 if before else 1)
        assert before is None or (before["valid_to"] == r["valid_from"] and before[2:9] != r[2:9])
        steps[r["user_id"]] = r


def test_latest_carts_replace_earlier_ones(spark):
    line = "struct<id:bigint,price:double,quantity:bigint>"
    rows = [
        (1, (1, 10, 5.0, [(1, 5.0, 1)])),
        (2, (1, 10, 8.0, [(1, 4.0, 1), (2, 4.0, None)])),
        (3, (1, 10, 9.0, [])),
        (1, (2, 10, float("nan"), [(1, 1.0, 3)])),
        (1, (3, None, 7.0, [(1, 1.0, 3)])),
    ]
    carts = spark.createDataFrame(rows, f"snapshot_id bigint, r struct<id:bigint,userId:bigint,total:double,products:array<{line}>>")
    assert [tuple(r)[0::3] for r in history.latest_cart_totals(carts.where("r.id <> 2")).collect()] == [(10, 1)]
    (row,) = history.latest_cart_totals(carts).collect()
    assert row["spent_exact"] == 16 and row["spent_odd"] != row["spent_odd"] and row["items"] == 4


def test_latest_summary_has_every_user_once(spark, tables):
    rows = history.user_summary_latest(spark, tables).collect()
    assert len({r["user_id"] for r in rows}) == len(rows) == upsert_latest_users(spark, tables).count()
    assert [(-r["total_spent"], r["user_id"]) for r in rows] == sorted((-r["total_spent"], r["user_id"]) for r in rows)


def test_partners_match_brute_force(spark, tables):
    carts = {}
    for r in table_rows(loaded_tables(spark, tables)["carts"]).where("product_id is not null").collect():
        carts.setdefault(r["cart_id"], set()).add(r["product_id"])
    counts = Counter(pair for items in carts.values() for pair in combinations(sorted(items), 2))
    partners = {}
    for (a, b), n in counts.items():
        partners.setdefault(a, []).append((-n, b))
        partners.setdefault(b, []).append((-n, a))
    want = {(a, i, b, -n) for a, found in partners.items() for i, (n, b) in enumerate(sorted(found)[:5], 1)}
    assert {tuple(r) for r in baskets.products_bought_together(spark, tables).collect()} == want


def test_spellings_become_one_category(spark):
    rows = [("Home", 1.0, 1), (" hOME \n", 2.0, 2), ("Straße", 4.0, 1), ("STRASSE", 8.0, 1), ("a  B", 1.0, 1), (None, 3.0, None), (" ", 5.0, 1)]
    summary = spark.createDataFrame(rows, "category string, total_sales double, total_items_sold bigint").withColumn("last_updated", F.current_timestamp())
    got = {r["category"]: (r["total_sales"], r["total_items_sold"]) for r in reports.category_summary_normalised(summary).collect()}
    assert got == {"home": (3.0, 3), "straße": (4.0, 1), "strasse": (8.0, 1), "a  b": (1.0, 1), None: (3.0, None), "": (5.0, 1)}


def test_medians_are_the_lower_middle_values(spark):
    values = {"a": [5, 5, 7 * lag.HOUR, -3 * lag.HOUR], "b": [1], "c": [-1, 4, 9 * lag.HOUR + 1, 9 * lag.HOUR, 9 * lag.HOUR]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]], "k string, v bigint")
    assert {r["k"]: r["median"] for r in lag.lower_medians(df, ["k"], "v").collect()} == {k: median_low(v) for k, v in values.items()}


def test_lag_counts_the_loaded_records(spark, tables):
    rows = lag.load_lag_per_snapshot(spark, tables).collect()
    users = sum(r["records"] for r in rows if r["data_type"] == "users")
    assert users == table_rows(loaded_tables(spark, tables)["users"]).count()
    assert all(r["min_lag"] <= r["median_lag"] <= r["max_lag"] for r in rows if r["min_lag"] is not None)


def test_field_types_count_every_value(spark):
    bodies = ['{"users": [{"id": 1, "x": 2.0}, {"id": 1e3, "x": null}, [true]]}', '{"users": []}', '{"users": [1}', "[]"]
    rows = [(i, "users", "u", NOON, 200, body, None) for i, body in enumerate(bodies)]
    got = {tuple(r)[1:] for r in field_types(spark.createDataFrame(rows, RAW_RESPONSES)).collect()}
    assert got == {
        ("users", "array", 2, 2), ("users[]", "object", 2, 1), ("users[]", "array", 1, 1), ("users[][]", "boolean", 1, 1),
        ("users[].id", "integer", 1, 1), ("users[].id", "decimal", 1, 1), ("users[].x", "decimal", 1, 1), ("users[].x", "null", 1, 1),
    }
