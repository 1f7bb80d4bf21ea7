"""Fetching the feed over HTTP on executors.

The endpoints are a DataFrame, so fetching is spread over tasks with
``mapInPandas``; each request has a 30 s timeout and a failure comes back as a
row with its error, never as an exception.  Fetching is a side effect: land
the result once and compute from the landed files, not from this plan.

Paged feeds are fetched as a page plan (offset and limit per request) so that
every page is its own row and a large feed spreads over many tasks.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.responses import read_responses, with_parse_status
from tidewater.specs import ENTITIES

# The fetch functions travel to executors by value, so workers need only the
# standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 30
ANSWER = T.StructType([T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()), T.StructField("error", T.StringType())])


def http_get(url: str, timeout: float = TIMEOUT_SECONDS) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) of one GET; errors are returned, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            return getattr(resp, "status", 200) or 200, body, None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, body, f"{exc.code} {exc.reason}"
    except Exception as exc:  # network errors, timeouts, bad URLs: a row, not a crash
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch(endpoints: DataFrame, getter: Callable[[str], tuple] = http_get) -> DataFrame:
    """GET every ``url`` of ``endpoints`` on the executors; its columns are
    followed by those of the answer.  ``getter`` must be importable on executors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [getter(u) for u in pdf["url"]]
            yield pdf.assign(
                http_status=pd.array([r[0] for r in results], dtype="Int32"),
                body=[r[1] for r in results],
                error=[r[2] for r in results],
            )

    schema = T.StructType(endpoints.schema.fields + ANSWER.fields)
    return endpoints.mapInPandas(run, schema)


def feed_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One endpoint per entity: the feed URL the recorded requests were sent
    to, without its paging parameters."""
    base = F.regexp_replace("url", r"\?.*$", "")
    return read_responses(spark, tables_dir).groupBy("data_type").agg(F.min(base).alias("url"))


def fetch_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request per entity, errors as rows."""
    return fetch(feed_endpoints(spark, tables_dir))


def page_plan(firsts: DataFrame, limit: int) -> DataFrame:
    """Every (data_type, skip) request needed to cover ``total`` records,
    from one row per entity holding its base url and total."""
    return firsts.select(
        "data_type", "url", F.explode(F.sequence(F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(limit))).alias("skip")
    ).select(
        "data_type", "skip", F.concat("url", F.lit(f"?limit={limit}&skip="), F.col("skip").cast("string")).alias("page_url")
    )


def paged_feed_fetch(spark: SparkSession, tables_dir: str, limit: int = 30) -> DataFrame:
    """Plan every page of each feed from its advertised total and resolve
    each page from the recorded responses (the latest ok response per page
    URL), then assemble the records of one snapshot per entity.

    Pages with no usable response are kept, with ``ok`` false, so a missing
    page is visible rather than silently dropped.
    """
    resp = with_parse_status(read_responses(spark, tables_dir))
    ok = resp.where(F.col("ok"))
    base = F.regexp_replace("url", r"\?.*$", "")
    totals = ok.select(
        "data_type", base.alias("url"), F.get_json_object("body", "$.total").cast("bigint").alias("total")
    ).groupBy("data_type", "url").agg(F.max("total").alias("total"))
    plan = page_plan(totals, limit)
    latest = ok.groupBy(F.col("url").alias("page_url")).agg(
        F.max(F.struct("requested_at", "response_id", "body")).alias("best")
    )
    pages = plan.join(latest, "page_url", "left")
    arrays = F.coalesce(*[F.when(F.col("data_type") == s.array, F.get_json_object("best.body", f"$.{s.array}")) for s in ENTITIES])
    return pages.select(
        "data_type", "skip", "page_url",
        F.col("best").isNotNull().alias("ok"),
        F.coalesce(F.json_array_length(arrays), F.lit(0)).cast("bigint").alias("records"),
    )
