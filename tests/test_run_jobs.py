"""Jobs that run the write pipeline, over feed tables whose results are worked out by hand."""

import pytest
from pyspark.sql import functions as F
from test_two_runs import FIRST, RUN_TIMES, SECOND

from tidewater.plans import loads, runs
from tidewater.specs import ENTITIES, USERS


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for spec in ENTITIES:
        pages = [{"page_id": n + 1, "snapshot_id": n + 1, "fetched_at": RUN_TIMES[n], "page_size": 30, spec.array: records[spec.name]} for n, records in enumerate((FIRST, SECOND))]
        spark.createDataFrame(pages, spec.envelope).coalesce(1).write.parquet(f"{folder}/{spec.name.removesuffix('s')}_feed.parquet")
    return folder


def test_loaded_rows_and_marks(spark, shop):
    found = {tuple(r) for r in runs.incremental_load(spark, shop).collect()}
    assert found == {("users", 4, 4, 4), ("products", 3, 13, 3), ("carts", 8, 105, 8)}


def test_first_load_and_summary(spark, shop):
    assert {tuple(r) for r in runs.initial_load(spark, shop).collect()} == {("users", 3), ("products", 2), ("carts", 6)}
    assert {tuple(r) for r in runs.load_summary(spark, shop).collect()} == {("users", 4), ("products", 3), ("carts", 8), (None, 15)}


def test_reports_are_rebuilt(spark, shop):
    assert [tuple(r) for r in runs.refresh_reports(spark, shop).collect()] == [("user_summary", 4), ("category_summary", 2), ("cart_details", 8)]


def test_users_survive_json(spark, shop):
    bodies = loads.json_round_trip(spark, shop)
    assert bodies.where("page_id = 1").select(F.get_json_object("body", "$.users[1].address.postalCode")).first()[0] == "01234"
    back = {r["page_id"]: [(u["id"], u["firstName"], u["address"]["city"]) for u in r["users"]] for r in loads.parse_envelope_bodies(bodies, USERS).collect()}
    assert back == {n + 1: [(u["id"], u["firstName"], u["address"]["city"]) for u in records["users"]] for n, records in enumerate((FIRST, SECOND))}
