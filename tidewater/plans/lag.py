"""How old records are when they load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.marks import loaded_records
from tidewater.plans.state import loaded_tables, run_times
from tidewater.specs import ENTITIES

HOUR = 3_600_000_000


def _holding(values: DataFrame, keys: list[str], bucket: Column, place: str) -> DataFrame:
    """Per key, the bucket that holds the value at ``place`` in ascending order, and its place in there."""
    counts = values.groupBy(*keys, place, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy(*keys).orderBy("bucket")) - F.col("n")
    held = counts.withColumn("within", F.col(place) - before).where("within between 1 and n")
    return held.select(*keys, "bucket", "within")


def lower_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median per key, the lower middle value of an even number.

    Counts per hour find the hour of the median, counts per value within it
    the median, so no task sorts all values of a key.
    """
    known = values.where(F.col(value).isNotNull())
    middle = known.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / 2).alias("middle"))
    hour = F.floor(F.col(value) / HOUR)
    hours = _holding(known.join(middle, keys), keys, hour, "middle")
    near = known.withColumn("bucket", hour).join(hours, [*keys, "bucket"]).drop("bucket")
    return _holding(near, keys, F.col(value), "within").select(*keys, F.col("bucket").alias("median"))


def load_lag_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from a record's last change to the run that loads it, per run and entity."""
    loads = loaded_tables(spark, tables_dir, [s.only(fields=("updatedAt",)) for s in ENTITIES]).values()
    runs = reduce(DataFrame.unionByName, [run_times(load.envelopes) for load in loads]).groupBy("snapshot_id").agg(F.min("run_ts").alias("run_ts"))
    records = reduce(
        DataFrame.unionByName,
        [loaded_records(x.records, x.marks.drop("run_ts"), x.spec).select("snapshot_id", F.lit(x.spec.name).alias("data_type"), "r.updatedAt") for x in loads],
    )
    # One row per run, whatever the size of the feeds.
    lags = records.join(F.broadcast(runs), "snapshot_id").withColumn("lag", F.unix_micros("run_ts") - F.unix_micros("updatedAt"))
    keys = ["snapshot_id", "data_type"]
    sums = lags.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), F.min("lag").alias("min"), F.avg("lag").alias("avg"), F.max("lag").alias("max"))
    grid = runs.select("snapshot_id", F.explode(F.array(*[F.lit(s.name) for s in ENTITIES])).alias("data_type"))
    found = grid.join(sums, keys, "left").join(lower_medians(lags, keys, "lag"), keys, "left")
    return found.select(*keys, F.coalesce("records", F.lit(0)).alias("records"), *[(F.col(c) / 1e6).alias(f"{c}_lag") for c in ("min", "median", "avg", "max")])
