"""Two scheduled runs over a small shop, with results worked out by hand, and a load from fetched pages."""

import datetime as dt

from tidewater.pipeline import Pipeline
from tidewater.plans.pages import fetch_feeds, load_pages
from tidewater.session import new_work_dir
from tidewater.specs import CARTS, ENTITIES, PRODUCTS, USERS

RUN_TIMES = [dt.datetime(2026, 6, 1, hour, tzinfo=dt.timezone.utc) for hour in (0, 6)]


def user(i, city, code="LS1"):
    return {"id": i, "firstName": f"user{i}", "address": {"city": city, "postalCode": code}}


def product(i, category, price, brand="own"):
    return {"id": i, "title": f"product{i}", "category": category, "brand": brand, "price": float(price)}


def cart(i, owner, total, *lines):
    return {"id": i, "userId": owner, "total": float(total), "products": [{"id": p, "quantity": n, "price": float(price)} for p, n, price in lines]}


KEPT_CARTS = [
    cart(100, 1, 260, (10, 2, 80), (11, 2, 50)),
    cart(101, 1, 200, (12, 1, 200)),
    cart(102, 2, 160, (10, 1, 80), (10, 1, 80)),
    cart(104, 9, 200, (12, 1, 200)),
]
FIRST = {
    "users": [user(0, "Bath"), user(1, "Leeds", "01234"), user(2, "York"), user(3, "Leeds")],
    "products": [product(10, "home", 80), product(11, "home", 50), product(12, "tech", 200, None), product(13, "tech", 5)],
    "carts": [*KEPT_CARTS, cart(103, 3, 0)],
}
SECOND = {
    "users": [user(0, "Bath"), user(1, "Leeds", "01234"), user(2, "Hull"), user(3, "Leeds"), user(4, "Ely")],
    "products": [product(10, "home", 80), product(11, "home", 60), product(12, "tech", 200, None), product(13, "tech", 55)],
    "carts": [*KEPT_CARTS, cart(103, 3, 55, (13, 1, 55)), cart(105, 3, 135, (13, 1, 55), (10, 1, 80))],
}


def run(spark, pipe, number, records):
    feeds = {}
    for spec in ENTITIES:
        page = {"page_id": number, "snapshot_id": number, "fetched_at": RUN_TIMES[number - 1], "page_size": 30, spec.array: records[spec.name]}
        feeds[spec.name] = spark.createDataFrame([page], spec.envelope)
    return [r.rows_loaded for r in pipe.run_snapshot(feeds, number, RUN_TIMES[number - 1])]


def state(pipe):
    """Marks and reports as stored; the reports in their own order."""
    rows = lambda name, *columns: [tuple(r) for r in pipe.wh.read(name).select(*columns).collect()]
    marks = [pipe.wh.max_key(spec.table, spec.key) for spec in ENTITIES]
    details = pipe.wh.count("cart_details")
    return marks, rows("user_summary", "user_id", "total_spent", "total_items"), rows("category_summary", "category", "total_sales", "total_items_sold"), details


def test_two_runs(spark):
    pipe = Pipeline(spark, new_work_dir(spark, "two-runs"))
    assert run(spark, pipe, 1, FIRST) == [3, 2, 6]
    assert state(pipe) == ([3, 12, 104], [(1, 720.0, 5), (2, 320.0, 2), (3, 0.0, 0)], [("home", 580.0, 4), ("tech", 400.0, 2)], 6)
    assert pipe.null_counts["products"]["brand"] == 1
    assert run(spark, pipe, 2, SECOND) == [1, 1, 2]
    spent = [(1, 720.0, 5), (2, 320.0, 2), (3, 270.0, 2), (4, 0.0, 0)]
    after = ([4, 13, 105], spent, [("home", 715.0, 5), ("tech", 535.0, 3)], 8)
    assert state(pipe) == after
    cities = {r["user_id"]: (r["city"], r["postal_code"]) for r in pipe.wh.read(USERS.table).collect()}
    assert cities[1] == ("Leeds", "01234") and cities[2][0] == "York"
    assert {r["product_id"] for r in pipe.wh.read(PRODUCTS.table).collect()} == {10, 12, 13}
    assert run(spark, pipe, 2, SECOND) == [0, 0, 0]
    assert state(pipe) == after
    assert pipe.wh.read(CARTS.table).where("cart_id = 102").count() == 2


def test_live_feeds_are_fetched_and_loaded(spark):
    def answer(url):
        """Made-up pages of 65 users; the second feed's second page never arrives."""
        import json

        skip = int(url.split("skip=")[1])
        if "broken" in url and skip == 30:
            return 500, None, "500 Server Error"
        users = [{"id": i + 1, "firstName": f"user{i}"} for i in range(skip, min(skip + 30, 65))]
        return 200, json.dumps({"users": users, "total": 65, "skip": skip, "limit": 30}), None

    pipe = Pipeline(spark, new_work_dir(spark, "live"))
    endpoints = spark.createDataFrame([(1, "users", "http://shop/users"), (2, "users", "http://broken/users")], "feed_id long, data_type string, url string")
    fetches = fetch_feeds(pipe, endpoints, answer)
    asked = {(r["feed_id"], r["skip"]): r["count"] for r in fetches.groupBy("feed_id", "skip").count().collect()}
    assert asked == {(1, 0): 1, (1, 30): 1, (1, 60): 1, (2, 0): 1, (2, 30): 3, (2, 60): 1}
    loads = {r["feed_id"]: (r["status"], r["rows_loaded"]) for r in load_pages(pipe, fetches, RUN_TIMES[0]).collect()}
    assert loads == {1: ("SUCCESS", 65), 2: ("FAILED", 0)}
    assert pipe.wh.count(USERS.table) == 65
