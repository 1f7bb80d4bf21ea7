"""What to reorder and whom to make offers, from the newest snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import as_double, exact
from tidewater.operators.merge import latest_per_key
from tidewater.operators.ordered import running_total
from tidewater.session import new_work_dir
from tidewater.sources.feeds import read_feed, unwrap
from tidewater.specs import CARTS, PRODUCTS, EntitySpec
from tidewater.tables import Warehouse

SALES_DAYS = 30
SCORES = {"recency": "last_cart", "frequency": "carts", "monetary": "spent"}


def newest_records(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """The newest snapshot's records as columns, the latest version of each id."""
    pages = read_feed(spark, tables_dir, spec)
    newest = pages.agg(F.max("snapshot_id")).first()[0]
    records = unwrap(pages.where(F.col("snapshot_id") == F.lit(newest)), spec, keep=("page_id",))
    keyed = records.select(F.col("r.id").alias("id"), F.col("r.updatedAt").alias("updated"), "page_id", "pos", "r")
    return latest_per_key(keyed, "id", ["updated", "page_id", "pos"], "r").select("r.*")


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that each product's stock lasts at the sales pace of the last 30 days, most urgent first."""
    as_of = read_feed(spark, tables_dir, CARTS).agg(F.max("fetched_at")).first()[0]
    end = F.lit(as_of).cast("timestamp")
    recent = newest_records(spark, tables_dir, CARTS).where((F.col("updatedAt") <= end) & (F.col("updatedAt") > end - F.expr(f"INTERVAL {24 * SALES_DAYS} HOURS")))
    sold = recent.select(F.inline("products")).groupBy("id").agg(F.sum("quantity").alias("sold"))
    products = newest_records(spark, tables_dir, PRODUCTS).select("id", "title", "stock").join(sold, "id", "left")
    sold = F.coalesce("sold", F.lit(0)).cast("bigint")
    cover = products.select(F.col("id").alias("product_id"), F.col("title").alias("name"), "stock", sold.alias("sold"))
    return cover.withColumn("days_left", F.expr(f"if(sold > 0, double(stock * {SALES_DAYS}) / sold, null)")).orderBy(F.asc_nulls_last("days_left"), "product_id")


def with_fifths(wh: Warehouse, rows: DataFrame, column: str, score: str, count: int) -> DataFrame:
    """Add a score from 1 to 5: one more for each fifth of all rows that has smaller values.

    Only the values at which the score goes up, four at most, meet the rows.
    """
    values = running_total(wh, rows.groupBy(column).agg(F.count("*").alias("n")), column, "n")
    scored = values.select(F.col(column).alias("value"), F.expr(f"int(5 * before div {max(count, 1)})").alias("fifth"))
    steps = scored.groupBy("fifth").agg(F.min("value").alias("value")).where("fifth > 0").orderBy("fifth").collect()
    points = reduce(lambda lower, s: F.when(F.col(column) >= F.lit(s["value"]), s["fifth"] + 1).otherwise(lower), steps, F.lit(1))
    return rows.withColumn(score, points)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer's last cart, number of carts and spend, each scored from 1 to 5."""
    carts = newest_records(spark, tables_dir, CARTS).where("userId is not null and updatedAt is not null and size(products) > 0")
    spent = F.round(as_double(F.coalesce(F.sum(exact(F.col("total"))), F.lit(0))), 2)
    buyers = carts.groupBy(F.col("userId").alias("user_id")).agg(F.max("updatedAt").alias("last_cart"), F.count("*").alias("carts"), spent.alias("spent"))
    wh = Warehouse(spark, new_work_dir(spark, "segments"))
    count = wh.replace("buyers", buyers)
    return reduce(lambda rows, s: with_fifths(wh, rows, SCORES[s], s, count), SCORES, wh.read("buyers"))


NEWEST = """
SELECT r FROM (
  SELECT f.page_id, unnest(f.{0}) AS r, generate_subscripts(f.{0}, 1) AS pos FROM {1} f
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM {1}))
WHERE r.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.updatedAt DESC NULLS LAST, page_id DESC, pos DESC) = 1
"""

STOCK_COVER_SQL = f"""
WITH p AS ({NEWEST.format("products", "product_feed")}), c AS ({NEWEST.format("carts", "cart_feed")}),
as_of AS (SELECT max(fetched_at) AS t FROM cart_feed),
lines AS (SELECT unnest(r.products) AS l FROM c, as_of WHERE r.updatedAt <= t AND r.updatedAt > t - INTERVAL 720 HOURS),
sales AS (SELECT l.id AS id, sum(l.quantity) AS sold FROM lines GROUP BY l.id)
SELECT r.id AS product_id, r.title AS name, r.stock AS stock, coalesce(sold, 0)::BIGINT AS sold,
       CASE WHEN sold > 0 THEN (r.stock * 30)::DOUBLE / sold END AS days_left
FROM p LEFT JOIN sales ON sales.id = p.r.id
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH c AS ({NEWEST.format("carts", "cart_feed")}),
buyers AS (
  SELECT r.userId AS user_id, max(r.updatedAt) AS last_cart, count(*) AS carts,
         round(coalesce(sum(CASE WHEN NOT isnan(r.total) THEN r.total::DECIMAL(18, 6) END), 0)::DOUBLE, 2) AS spent
  FROM c WHERE r.userId IS NOT NULL AND r.updatedAt IS NOT NULL AND len(r.products) > 0 GROUP BY r.userId)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_cart) - 1) // count(*) OVER ())::INT AS recency,
       (1 + 5 * (rank() OVER (ORDER BY carts) - 1) // count(*) OVER ())::INT AS frequency,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS monetary
FROM buyers
"""
