"""Approximate distinct counts and quantiles.

Distinct buyers per category merge HyperLogLog sketches: lines are reduced to
one sketch per product (partial aggregation absorbs a hot product), the
sketches meet the products table on the product id, and are unioned per
category.  Quantiles use Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.reports import user_summary
from tidewater.plans.state import loaded_tables, table_rows
from tidewater.sources.feeds import read_feed, unwrap
from tidewater.specs import CARTS, PRODUCTS, USERS

LG_K = 14  # HLL sketch size 2^14 registers: about 0.8% standard error
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000


def approx_distinct_buyers(products: DataFrame, carts: DataFrame) -> DataFrame:
    """Buyers per category with a joined line; a sketch passes over null users, so a category with no others has 0."""
    per_product = (
        carts.groupBy("product_id")
        .agg(F.hll_sketch_agg("user_id", LG_K).alias("sketch"))
    )
    cats = products.select("product_id", "category").distinct()
    return (
        per_product.join(cats, "product_id")
        .groupBy("category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def approx_distinct_buyers_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (PRODUCTS, CARTS))
    return approx_distinct_buyers(table_rows(t["products"]), table_rows(t["carts"]))


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (USERS, CARTS))
    report = user_summary(table_rows(t["users"]), table_rows(t["carts"]), sort=False)
    q = F.percentile_approx("total_spent", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return report.agg(q.alias("q")).select(
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), F.col("q")[3].alias("p99")
    )


def approx_distinct_products_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = unwrap(read_feed(spark, tables_dir, CARTS), CARTS, keep=("snapshot_id",))
    lines = recs.select("snapshot_id", F.explode("r.products").alias("l"))
    return lines.where(F.col("l.id").isNotNull()).groupBy("snapshot_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("l.id"), LG_K)).alias("products")
    )
