"""Products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.state import entity_load, table_rows
from tidewater.specs import CARTS


def shared_carts(lines: DataFrame, partners: int) -> DataFrame:
    """For each product, the ``partners`` others that share most carts with it.

    Each pair is counted in one direction and mirrored afterwards.  The count
    is made before rows meet on a product, so a product in most carts brings
    one row per partner.
    """
    items = lines.where("product_id is not null").select("cart_id", "product_id").distinct()
    pairs = (
        items.alias("a")
        .join(items.alias("b"), (F.col("a.cart_id") == F.col("b.cart_id")) & (F.col("a.product_id") < F.col("b.product_id")))
        .groupBy(F.col("a.product_id").alias("x"), F.col("b.product_id").alias("y"))
        .agg(F.count(F.lit(1)).alias("shared_carts"))
    )
    both = F.array(*[F.struct(F.col(p).alias("product_id"), F.col(q).alias("partner_id")) for p, q in ("xy", "yx")])
    best_first = Window.partitionBy("product_id").orderBy(F.desc("shared_carts"), "partner_id")
    ranked = pairs.select("shared_carts", F.inline(both)).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= partners).select("product_id", F.col("rank").cast("bigint"), "partner_id", "shared_carts")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of each product, over the loaded cart lines."""
    return shared_carts(table_rows(entity_load(spark, tables_dir, CARTS.only("product_id"))), 5)
