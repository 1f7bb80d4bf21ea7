"""Feeds that were fetched page by page, put together and loaded.

A page counts once, by its latest good response.  A feed with a missing page
is left out as a whole; the others load.  All feeds go through the same few
jobs, so their number does not matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.clean import passes_rules, to_clean_rows
from tidewater.pipeline import RUN_LOG_TABLE, Pipeline
from tidewater.session import in_utc, new_work_dir
from tidewater.sources.http import fetch, http_get
from tidewater.sources.responses import whole_number, wrapped
from tidewater.specs import ENTITIES, PAGE_FETCHES, RUN_LOG

PAGE_SIZE = 30
FEED = ["feed_id", "data_type"]
BODY = T.ArrayType(
    T.StructType([T.StructField("total", T.DoubleType())] + [T.StructField(s.array, T.ArrayType(T.StringType())) for s in ENTITIES])
)


def read_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_utc(spark).read.schema(PAGE_FETCHES).parquet(f"{tables_dir}/page_fetches.parquet")


def _elements(page: Column) -> Column:
    """The array named after the row's data_type, each element as its own JSON text."""
    return F.coalesce(*[F.when(F.col("data_type") == s.name, page[s.array]) for s in ENTITIES])


def planned_pages(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The good planned pages (feed_id, data_type, skip, body) and one row per
    feed with its number of planned and missing pages, null if it has no good response."""
    page = F.when(F.col("http_status") == 200, wrapped(F.col("body"), BODY)[0])
    total = F.when(_elements(F.col("page")).isNotNull() & (F.col("page.total") == F.floor("page.total")), F.col("page.total"))
    latest = (
        fetches.withColumn("page", page)
        .withColumn("total", total.cast("bigint"))
        .groupBy(*FEED, "skip")
        .agg(F.max("total").alias("total"), F.max(F.when(F.col("total").isNotNull(), F.struct("requested_at", "fetch_id", "body"))).alias("best"))
    )
    totals = latest.groupBy(*FEED).agg(F.max("total").alias("feed_total"))
    planned = (F.col("skip") == 0) | ((F.col("skip") > 0) & (F.col("skip") < F.col("feed_total")) & (F.col("skip") % PAGE_SIZE == 0))
    pages = latest.where("best is not null").join(totals, FEED).where(planned).select(*FEED, "skip", "best.body")
    found = pages.groupBy(*FEED).agg(F.count(F.lit(1)).alias("found"))
    needed = F.when(F.col("feed_total").isNotNull(), F.greatest(F.ceil(F.col("feed_total") / PAGE_SIZE), F.lit(1)).cast("bigint"))
    feeds = totals.join(found, FEED, "left").select(
        *FEED, needed.alias("pages"), (needed - F.coalesce("found", F.lit(0))).alias("missing_pages")
    )
    return pages, feeds


def complete_pages(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    return pages.join(feeds.where("missing_pages = 0").select(*FEED), FEED)


def page_records(pages: DataFrame) -> DataFrame:
    """One row per array element, with its place in the page and its JSON text."""
    elements = _elements(wrapped(F.col("body"), BODY)[0])
    return pages.select(*FEED, "skip", F.posexplode(elements).alias("place", "record")).select(
        *FEED, "skip", F.col("place").cast("bigint"), F.coalesce("record", F.lit("null")).alias("record")
    )


def assemble_paged_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full list of records of every complete feed."""
    records = page_records(complete_pages(*planned_pages(read_fetches(spark, tables_dir))))
    return records.select(*FEED, "skip", "place", whole_number(F.get_json_object("record", "$.id")).alias("id"), "record")


def _decimals(kind: T.DataType) -> T.DataType:
    """The type with decimals for whole numbers, so that one written as 2.0 is read too."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _decimals(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_decimals(kind.elementType))
    return T.DecimalType(38, 10) if isinstance(kind, T.LongType) else kind


def fetch_feeds(pipe: Pipeline, endpoints: DataFrame, getter: Callable[[str], tuple] = http_get, attempts: int = 3) -> DataFrame:
    """Fetch every page of live feeds, ready for ``load_pages``.

    ``endpoints`` holds feed_id, data_type and url.  The first pages tell how
    many others there are; a page without a good response is asked for up to
    ``attempts`` times.  All responses are stored before they are used, so a
    repeated run asks only for what is still missing.
    """
    pipe.wh.ensure("page_fetches", PAGE_FETCHES)
    for _ in range(attempts + 1):
        fetches = pipe.wh.read("page_fetches", PAGE_FETCHES)
        good, feeds = planned_pages(fetches)
        last = F.greatest(F.coalesce("pages", F.lit(1)), F.lit(1)).cast("bigint") - 1
        due = endpoints.join(feeds, FEED, "left").select(*FEED, "url", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("page"))
        due = due.withColumn("skip", F.col("page") * PAGE_SIZE).join(good.select(*FEED, "skip"), [*FEED, "skip"], "left_anti")
        url = F.concat("url", F.lit(f"?limit={PAGE_SIZE}&skip="), F.col("skip").cast("string"))
        # A stated number of partitions is kept, so that requests run side by side.
        due = due.select(*FEED, "skip", url.alias("url")).repartition(pipe.spark.sparkContext.defaultParallelism)
        answers = fetch(due, getter).withColumn("requested_at", F.current_timestamp())
        answers = answers.withColumn("fetch_id", F.xxhash64("feed_id", "url", "requested_at"))
        if not pipe.wh.append("page_fetches", answers.select(*PAGE_FETCHES.names)):
            break
    return pipe.wh.read("page_fetches", PAGE_FETCHES)


def load_pages(pipe: Pipeline, fetches: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Land, log, clean and load the complete feeds, then rebuild the reports.

    The clean tables are replaced by the feeds' rows.  Returns one row per
    feed; an incomplete one is FAILED, with no records and no rows.
    """
    pipe.setup()
    pages, feeds = planned_pages(fetches)
    pipe.wh.replace("page_feeds", feeds)
    feeds = pipe.wh.read("page_feeds")
    pipe.wh.replace("landed_pages", complete_pages(pages, feeds))
    records = page_records(pipe.wh.read("landed_pages"))
    loaded = []
    for spec in ENTITIES:
        parsed = records.where(F.col("data_type") == spec.name).select(*FEED, F.from_json("record", _decimals(spec.record)).alias("r"))
        rows = to_clean_rows(parsed.where(passes_rules(spec)), spec, F.lit(run_ts), keep=tuple(FEED))
        pipe.wh.replace(spec.staging_table, rows)
        staged = pipe.wh.read(spec.staging_table)
        pipe.store(spec, spec.table, staged.drop(*FEED))
        loaded.append(staged.groupBy(*FEED).agg(F.count(F.lit(1)).alias("rows_loaded")))
    seen = records.groupBy(*FEED).agg(F.count(F.lit(1)).alias("records"))
    rows = loaded[0].unionByName(loaded[1]).unionByName(loaded[2])
    result = feeds.join(seen, FEED, "left").join(rows, FEED, "left").select(
        *FEED, "pages", "missing_pages",
        F.when(F.col("missing_pages") == 0, "SUCCESS").otherwise("FAILED").alias("status"),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
    )
    pipe.wh.replace("feed_loads", result)
    result = pipe.wh.read("feed_loads")
    pipe.wh.append(RUN_LOG_TABLE, _log_rows(result, run_ts))
    pipe.refresh_reports()
    return result


def _log_rows(loads: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """EXTRACTED and SUCCESS for a loaded feed, FAILED with the reason for another."""
    missing = F.coalesce(F.format_string("%d of %d pages are missing", "missing_pages", "pages"), F.lit("no good response"))
    message = F.concat(F.lit("feed "), F.col("feed_id").cast("string"), F.lit(": "), F.when(F.col("pages").isNull(), "no good response").otherwise(missing))

    def row(status: str, count: Column, text: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), count.alias("records_processed"), text.alias("error_message"))

    nothing = F.lit(None).cast("string")
    done = F.array(row("EXTRACTED", F.col("records"), nothing), row("SUCCESS", F.col("rows_loaded"), nothing))
    failed = F.array(row("FAILED", F.lit(0).cast("bigint"), message))
    stamped = loads.select("data_type", F.lit(run_ts).alias("run_timestamp"), F.inline(F.when(F.col("status") == "SUCCESS", done).otherwise(failed)))
    return stamped.withColumn("last_run_timestamp", F.col("run_timestamp")).select(*RUN_LOG.names)


def etl_run_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from fetched pages, in a new warehouse."""
    pipe = Pipeline(spark, new_work_dir(spark, "pages"))
    return load_pages(pipe, read_fetches(spark, tables_dir), dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
