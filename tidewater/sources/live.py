"""Live feeds as a Spark data source: ``spark.read.format("shop_feed")``.

The first page tells how many records a feed has; each page is then a
partition of its own, fetched by the task that reads it.  A page without a
good answer fails its task, which Spark repeats, so a read is whole or fails.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidewater.sources.http import http_get

# The source travels to executors by value, so that workers don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FeedReader(DataSourceReader):
    """Reads one feed; ``getter`` gives (status, body, error) for a URL."""

    def __init__(self, options: dict[str, str], getter: Callable[[str], tuple]):
        for name in ("url", "array"):
            if name not in options:
                raise ValueError(f"the feed needs the option {name}")
        self.url, self.array, self.getter = options["url"], options["array"], getter
        self.size = int(options.get("pagesize", 30))
        if self.size < 1:
            raise ValueError("pageSize must be at least 1")

    def page(self, skip: int) -> dict:
        url = f"{self.url}?limit={self.size}&skip={skip}"
        status, body, error = self.getter(url)
        if status != 200:
            raise OSError(f"{url}: {error or status}")
        page = json.loads(body)
        if not isinstance(page, dict) or not isinstance(page.get(self.array), list):
            raise ValueError(f"{url}: no array {self.array}")
        return page

    def partitions(self) -> list[InputPartition]:
        first = self.page(0)
        total = int(first.get("total", len(first[self.array])))
        return [InputPartition(skip) for skip in range(0, max(total, 1), self.size)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for place, record in enumerate(self.page(partition.value)[self.array]):
            yield partition.value, place, json.dumps(record, ensure_ascii=False)


def register_feeds(spark: SparkSession, getter: Callable[[str], tuple] = http_get) -> None:
    """Make the format ``shop_feed`` known to a session.

    Its options are url, array (the field that holds the records) and pageSize
    (30).  A row holds skip and place, which say where in the feed a record
    stands, and the record as JSON text.
    """

    class Feed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "shop_feed"

        def schema(self) -> str:
            return "skip bigint, place bigint, record string"

        def reader(self, schema) -> FeedReader:
            return FeedReader({name.lower(): value for name, value in self.options.items()}, getter)

    spark.dataSource.register(Feed)
