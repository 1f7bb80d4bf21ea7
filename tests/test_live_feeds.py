"""Feeds read page by page as a data source, and marks read from file statistics."""

import json
import re

import pytest

from tidewater.sources.live import register_feeds
from tidewater.tables import Warehouse


def answers(total, broken=None):
    """Made-up pages of a feed of users."""

    def get(url):
        limit, skip = map(int, re.search(r"limit=(\d+)&skip=(\d+)", url).groups())
        if skip == broken:
            return 503, None, "503 Service Unavailable"
        users = [{"id": i + 1, "firstName": f"Zoë {i}"} for i in range(skip, min(skip + limit, total))]
        return 200, json.dumps({"users": users, "total": total}), None

    return get


def read(spark, getter, **options):
    register_feeds(spark, getter)
    return spark.read.format("shop_feed").options(url="http://feeds.invalid/users", array="users", **options).load()


def test_each_page_is_a_partition(spark):
    feed = read(spark, answers(65))
    assert feed.rdd.getNumPartitions() == 3
    rows = feed.selectExpr("skip + place + 1 as at", "cast(get_json_object(record, '$.id') as long) as id", "get_json_object(record, '$.firstName') as name").collect()
    assert sorted(map(tuple, rows)) == [(i + 1, i + 1, f"Zoë {i}") for i in range(65)]


def test_page_size_and_empty_feed(spark):
    assert read(spark, answers(10), pageSize=4).groupBy("skip").count().count() == 3
    assert read(spark, answers(0)).count() == 0


def test_a_missing_page_fails_the_read(spark):
    with pytest.raises(Exception, match="503"):
        read(spark, answers(65, broken=30)).count()
    with pytest.raises(Exception, match="no array"):
        read(spark, lambda url: (200, "[]", None)).count()


def test_marks_come_from_file_statistics(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path))
    assert tables.max_key("users", "id") == 0
    tables.replace("users", spark.range(5).selectExpr("id", "'x' as name"))
    tables.append("users", spark.range(40, 42).selectExpr("id", "'y' as name"))
    assert tables.max_key("users", "id") == 41
    plan = tables.largest("users", "id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [MAX(id)]" in plan
    tables.replace("users", spark.range(0).selectExpr("id", "'x' as name"))
    assert tables.max_key("users", "id") == 0
