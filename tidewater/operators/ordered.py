"""Running totals over a whole table in order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.tables import Warehouse


def running_total(wh: Warehouse, rows: DataFrame, by: str, amount: str) -> DataFrame:
    """``rows`` with ``before``: the amounts of all rows with a smaller ``by``, whose values must be distinct.

    Rows are dealt into ranges and stored, since ranges may fall otherwise a
    second time.  Each range is summed on its own, and one row per range tells
    what lies before it.
    """
    name = f"ranges_of_{by}"
    wh.replace(name, rows.repartitionByRange(by).withColumn("slice", F.spark_partition_id()))
    ranged = wh.read(name)
    ahead = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ranged.groupBy("slice").agg(F.sum(amount).alias("total"))
    slices = slices.select("slice", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("slice").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(amount).over(inside), F.lit(0)) + F.col("earlier")
    return ranged.join(F.broadcast(slices), "slice").withColumn("before", before.cast("bigint")).drop("slice", "earlier")
