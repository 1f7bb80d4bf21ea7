"""Reports over the clean tables.

The report functions take DataFrames (so the pipeline can feed them from
stored tables and the query jobs from the lazy load plan).  Aggregation always
happens before joins: cart lines are summed per user or per product first, so
a hot user or product (a tenth of all lines) is absorbed by map-side partial
aggregation instead of landing in one join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import exact, as_double, line_amount
from tidewater.plans.loaded_sql import LOADED_TABLES_CTE
from tidewater.plans.state import entity_load, loaded_tables, table_rows
from tidewater.session import new_work_dir
from tidewater.specs import CARTS, PRODUCTS, USERS
from tidewater.tables import Warehouse

def _zero():
    return F.lit(0).cast("bigint")


def _nan_aware(exact_sum: Column, odd_sum: Column) -> Column:
    """Combine an exact sum with the sum of non-finite inputs."""
    total = as_double(exact_sum)
    return F.when(odd_sum.isNull(), total).otherwise(odd_sum + F.coalesce(total, F.lit(0.0)))


def _odd(c: Column) -> Column:
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), c)


# ---------------------------------------------------------------------------
# user_summary


def user_totals(carts: DataFrame) -> DataFrame:
    """Per user: cart totals summed once per line, quantities summed."""
    return (
        carts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum(exact(F.col("total_cart_value"))).alias("spent_exact"),
            F.sum(_odd(F.col("total_cart_value"))).alias("spent_odd"),
            F.sum("quantity").alias("items"),
        )
    )


def user_summary(users: DataFrame, carts: DataFrame, sort: bool = True) -> DataFrame:
    """One row per users_table row: total_spent (each line counts its cart's
    whole total), total_items, zero-filled; highest spend first, ties by id."""
    out = from_line_totals(users, user_totals(carts))
    return out.orderBy(F.desc("total_spent"), "user_id") if sort else out


def from_line_totals(users: DataFrame, totals: DataFrame) -> DataFrame:
    """The columns of user_summary from sums per user."""
    return users.join(totals, "user_id", "left").select(
        "user_id",
        "first_name",
        F.coalesce(_nan_aware(F.col("spent_exact"), F.col("spent_odd")), F.lit(0.0)).alias("total_spent"),
        F.coalesce(F.col("items"), _zero()).alias("total_items"),
        "age",
        "city",
        F.col("load_timestamp").alias("last_updated"),
    )


def user_summary_corrected(users: DataFrame, carts: DataFrame) -> DataFrame:
    """As user_summary, but each distinct cart counts its total once."""
    per_cart = (
        carts.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "cart_id")
        .agg(F.max("total_cart_value").alias("total"), F.sum("quantity").alias("items"))
    )
    totals = per_cart.groupBy("user_id").agg(
        F.sum(exact(F.col("total"))).alias("spent_exact"),
        F.sum(_odd(F.col("total"))).alias("spent_odd"),
        F.sum("items").alias("items"),
    )
    return users.join(totals, "user_id", "left").select(
        "user_id",
        "first_name",
        F.coalesce(_nan_aware(F.col("spent_exact"), F.col("spent_odd")), F.lit(0.0)).alias("total_spent"),
        F.coalesce(F.col("items"), _zero()).alias("total_items"),
        "age",
        "city",
    )


# ---------------------------------------------------------------------------
# category_summary


def product_totals(carts: DataFrame) -> DataFrame:
    """Per product id: whole-cart totals per line, line values and quantities."""
    return carts.groupBy("product_id").agg(
        F.sum(exact(F.col("total_cart_value"))).alias("sales_exact"),
        F.sum(_odd(F.col("total_cart_value"))).alias("sales_odd"),
        F.sum(line_amount(F.col("price"), F.col("quantity"))).alias("line_exact"),
        F.sum(_odd(F.col("price") * F.col("quantity"))).alias("line_odd"),
        F.sum("quantity").alias("items"),
    )


def _category_join(products: DataFrame, carts: DataFrame) -> DataFrame:
    # Every products_table row joins (a repeated product row doubles its lines).
    return products.select("product_id", "category").join(product_totals(carts), "product_id")


def category_summary_from(sold: DataFrame, now: Column) -> DataFrame:
    """The columns of category_summary from products with the sums of their lines."""
    totals = _nan_aware(F.sum("sales_exact"), F.sum("sales_odd")).alias("total_sales"), F.sum("items").alias("total_items_sold")
    return sold.groupBy("category").agg(*totals).withColumn("last_updated", now)


def category_summary(products: DataFrame, carts: DataFrame, now: Column | None = None, sort: bool = True) -> DataFrame:
    """One row per exact category text with a joined line: total_sales sums
    the cart total of every joined line, total_items_sold the quantities."""
    out = category_summary_from(_category_join(products, carts), now if now is not None else F.current_timestamp())
    return out.orderBy(F.desc("total_sales"), "category") if sort else out


def category_summary_normalised(summary: DataFrame) -> DataFrame:
    """The category report with spellings that differ in case or outer white space added up.

    Case folds character by character, so texts keep their length.
    """

    def simple_fold(text: str) -> str:
        folded = ((c, c.casefold(), c.lower()) for c in text)
        return "".join(full if len(full) == 1 else low if len(low) == 1 else c for c, full, low in folded)

    fold = F.pandas_udf(lambda texts: texts.map(simple_fold, na_action="ignore"), "string")
    trimmed = F.regexp_replace("category", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return summary.groupBy(fold(trimmed).alias("category")).agg(
        F.sum("total_sales").alias("total_sales"), F.sum("total_items_sold").alias("total_items_sold"), F.max("last_updated").alias("last_updated")
    )


def category_sales_by_line(products: DataFrame, carts: DataFrame) -> DataFrame:
    """Per category: sum of each joined line's price * quantity (null price 0)."""
    return (
        _category_join(products, carts)
        .groupBy("category")
        .agg(
            _nan_aware(F.sum("line_exact"), F.sum("line_odd")).alias("total_sales"),
            F.sum("items").alias("total_items_sold"),
        )
    )


# ---------------------------------------------------------------------------
# cart_details


def cart_details(carts: DataFrame, sort: bool = True) -> DataFrame:
    out = carts.select("cart_id", "user_id", "product_id", "quantity", "price", "total_cart_value")
    return out.orderBy("cart_id", "product_id") if sort else out


# ---------------------------------------------------------------------------
# Attribution audits


def user_category_spend(users: DataFrame, products: DataFrame, carts: DataFrame) -> DataFrame:
    """Per (user, category): line value, items and distinct carts, over lines
    whose user and product are loaded (each distinct id counted once)."""
    known_users = users.select("user_id").distinct()
    # A product id may have several rows; if their categories differ, the
    # line belongs to each distinct (product, category) once.
    product_cats = products.select("product_id", "category").distinct()
    per_cart = (
        carts.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "product_id", "cart_id")
        .agg(
            F.sum(line_amount(F.col("price"), F.col("quantity"))).alias("value_exact"),
            F.sum(_odd(F.col("price") * F.col("quantity"))).alias("value_odd"),
            F.sum("quantity").alias("items"),
        )
    )
    joined = per_cart.join(product_cats, "product_id")
    # Lines are summed before they meet on the user, so that a user with very many is no hot key.
    spend = (
        joined.groupBy("user_id", "category", "cart_id")
        .agg(*[F.sum(c).alias(c) for c in ("value_exact", "value_odd", "items")])
        .groupBy("user_id", "category")
        .agg(
            _nan_aware(F.sum("value_exact"), F.sum("value_odd")).alias("line_value"),
            F.sum("items").alias("items"),
            F.count(F.lit(1)).alias("carts"),
        )
    )
    return spend.join(known_users, "user_id", "left_semi")


def orphan_cart_lines(users: DataFrame, products: DataFrame, carts: DataFrame) -> DataFrame:
    """Lines whose user is null or not loaded, or whose product is not loaded."""
    known_users = users.select("user_id").distinct().withColumn("_u", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    flagged = (
        carts.select("cart_id", "user_id", "product_id", "quantity")
        .join(known_users, "user_id", "left")
        .join(known_products, "product_id", "left")
        .select(
            "cart_id",
            "user_id",
            "product_id",
            "quantity",
            F.col("_u").isNull().alias("missing_user"),
            F.col("_p").isNull().alias("missing_product"),
        )
    )
    return flagged.where(F.col("missing_user") | F.col("missing_product"))


def hot_user_share(carts: DataFrame) -> DataFrame:
    """Lines and spend per user, with the user's share of all attributed lines."""
    per_user = (
        carts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(exact(F.col("total_cart_value"))).alias("spend_exact"),
            F.sum(_odd(F.col("total_cart_value"))).alias("spend_odd"),
        )
    )
    # The grand total is a scalar subquery over the per-user rows.
    all_lines = per_user.agg(F.sum("lines")).scalar()
    return per_user.select(
        "user_id",
        "lines",
        (F.col("lines") / all_lines).alias("line_share"),
        _nan_aware(F.col("spend_exact"), F.col("spend_odd")).alias("spend"),
    )


# ---------------------------------------------------------------------------
# Jobs over the feed tables


SPEND = CARTS.only("user_id", "total_cart_value", "quantity")
SALES = CARTS.only("product_id", "price", "total_cart_value", "quantity")
CATEGORIES = PRODUCTS.only("category")


def replaced(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Store a report as the next version of its table and read that back."""
    tables = Warehouse(spark, new_work_dir(spark, name))
    tables.replace(name, report)
    return tables.read(name)


def user_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (USERS.only("first_name", "age", "city"), SPEND))
    report = user_summary(table_rows(t["users"]), table_rows(t["carts"]), sort=False)
    return replaced(spark, "user_summary", report).orderBy(F.desc("total_spent"), "user_id")


def category_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (CATEGORIES, SALES))
    report = category_summary(table_rows(t["products"]), table_rows(t["carts"]), sort=False)
    return replaced(spark, "category_summary", report).orderBy(F.desc("total_sales"), "category")


def category_summary_normalised_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (CATEGORIES, SALES))
    report = category_summary_normalised(category_summary(table_rows(t["products"]), table_rows(t["carts"]), sort=False))
    return replaced(spark, "category_summary_normalised", report).orderBy(F.desc("total_sales"), "category")


def cart_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table_rows(entity_load(spark, tables_dir, CARTS.only(*CARTS.table_schema.names)))
    return cart_details(replaced(spark, "cart_details", cart_details(lines, sort=False)))


def user_summary_corrected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (USERS.only("first_name", "age", "city"), SPEND))
    return user_summary_corrected(table_rows(t["users"]), table_rows(t["carts"]))


def category_sales_by_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (CATEGORIES, CARTS.only(*CARTS.table_schema.names)))
    return category_sales_by_line(table_rows(t["products"]), table_rows(t["carts"]))


def user_category_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (USERS.only("user_id"), CATEGORIES, CARTS.only("user_id", "product_id", "price", "quantity")))
    return user_category_spend(table_rows(t["users"]), table_rows(t["products"]), table_rows(t["carts"]))


def orphan_cart_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir)
    return orphan_cart_lines(table_rows(t["users"]), table_rows(t["products"]), table_rows(t["carts"]))


def hot_user_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_user_share(table_rows(entity_load(spark, tables_dir, CARTS)))


# ---------------------------------------------------------------------------
# Reports as they stood after each load


def _snapshots(envelopes: DataFrame) -> DataFrame:
    return envelopes.select(F.col("snapshot_id").alias("k")).distinct()


def _after_each(increments: DataFrame, key: str, snapshots: DataFrame, sums: list[str]) -> DataFrame:
    """Running sums per key for every snapshot ``k`` from the key's first increment on."""
    first = increments.groupBy(key).agg(F.min("k").alias("_first"))
    grid = first.join(F.broadcast(snapshots), F.col("k") >= F.col("_first")).select(key, "k")  # snapshots: one row per load run
    so_far = Window.partitionBy(key).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.alias("g").join(increments.alias("i"), F.expr(f"g.`{key}` <=> i.`{key}` and g.k = i.k"), "left")
    return joined.select(f"g.{key}", "g.k", *[f"i.{c}" for c in sums]).withColumns({c: F.sum(c).over(so_far) for c in sums})


def category_summary_per_snapshot(products: DataFrame, carts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Category report after each load k, from rows loaded at or before k.

    ``products`` and ``carts`` carry the ``snapshot_id`` of the load that wrote
    each row.  A joined line counts from the later of its two loads on; a
    running sum over the loads of each category gives the state after each.
    """
    line_part = carts.groupBy("product_id", "snapshot_id").agg(
        F.sum(exact(F.col("total_cart_value"))).alias("sales_exact"),
        F.sum(_odd(F.col("total_cart_value"))).alias("sales_odd"),
        F.sum("quantity").alias("items"),
    )
    prod = products.select("product_id", "category", F.col("snapshot_id").alias("p_snap"))
    increments = (
        line_part.join(prod, "product_id")
        .withColumn("from_snap", F.greatest("snapshot_id", "p_snap"))
        .groupBy("category", "from_snap")
        .agg(F.sum("sales_exact").alias("sales_exact"), F.sum("sales_odd").alias("sales_odd"), F.sum("items").alias("items"))
    )
    states = _after_each(increments.withColumnRenamed("from_snap", "k"), "category", snapshots, ["sales_exact", "sales_odd", "items"])
    return states.select(
        F.col("k").alias("snapshot_id"),
        "category",
        _nan_aware(F.col("sales_exact"), F.col("sales_odd")).alias("total_sales"),
        F.col("items").alias("total_items_sold"),
    )


def user_spend_per_snapshot(users: DataFrame, carts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per load k and per distinct user loaded at or before k: spend and items
    over the lines loaded at or before k, zero when none."""
    first_load = users.groupBy("user_id").agg(F.min("snapshot_id").alias("first_snap"))
    inc = (
        carts.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "snapshot_id")
        .agg(
            F.sum(exact(F.col("total_cart_value"))).alias("spent_exact"),
            F.sum(_odd(F.col("total_cart_value"))).alias("spent_odd"),
            F.sum("quantity").alias("items"),
        )
    )
    sums = ["spent_exact", "spent_odd", "items"]
    # A user's own load adds nothing but starts their rows.
    start = first_load.select("user_id", F.col("first_snap").alias("snapshot_id"), *[F.lit(None).cast("long").alias(c) for c in sums])
    steps = inc.unionByName(start).groupBy("user_id", F.col("snapshot_id").alias("k")).agg(*[F.sum(c).alias(c) for c in sums])
    states = _after_each(steps, "user_id", snapshots, sums).join(first_load, "user_id").where("k >= first_snap")
    return states.select(
        F.col("k").alias("snapshot_id"),
        "user_id",
        F.coalesce(_nan_aware(F.col("spent_exact"), F.col("spent_odd")), F.lit(0.0)).alias("total_spent"),
        F.coalesce(F.col("items"), _zero()).alias("total_items"),
    )


def category_summary_per_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (PRODUCTS, CARTS))
    snaps = _snapshots(t["carts"].envelopes).unionByName(_snapshots(t["products"].envelopes)).distinct()
    return category_summary_per_snapshot(t["products"].loaded, t["carts"].loaded, snaps)


def user_spend_per_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_tables(spark, tables_dir, (USERS, CARTS))
    snaps = _snapshots(t["users"].envelopes).unionByName(_snapshots(t["carts"].envelopes)).distinct()
    return user_spend_per_snapshot(t["users"].loaded, t["carts"].loaded, snaps)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the report jobs

USER_SUMMARY_SQL = LOADED_TABLES_CTE + """
, totals AS (
  SELECT user_id, sum(total_cart_value::DECIMAL(18,6)) AS spent, sum(quantity) AS items
  FROM carts_table WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.first_name, coalesce(t.spent, 0)::DOUBLE AS total_spent,
       coalesce(t.items, 0)::BIGINT AS total_items, u.age, u.city, u.load_timestamp AS last_updated
FROM users_table u LEFT JOIN totals t USING (user_id)
ORDER BY total_spent DESC, user_id
"""

CATEGORY_SUMMARY_SQL = LOADED_TABLES_CTE + """
SELECT p.category, sum(c.total_cart_value::DECIMAL(18,6))::DOUBLE AS total_sales,
       sum(c.quantity)::BIGINT AS total_items_sold, current_timestamp AS last_updated
FROM carts_table c JOIN products_table p ON c.product_id = p.product_id
GROUP BY p.category
ORDER BY total_sales DESC, p.category
"""

CART_DETAILS_SQL = LOADED_TABLES_CTE + """
SELECT cart_id, user_id, product_id, quantity, price, total_cart_value
FROM carts_table ORDER BY cart_id, product_id
"""

USER_SUMMARY_CORRECTED_SQL = LOADED_TABLES_CTE + """
, per_cart AS (
  SELECT user_id, cart_id, max(total_cart_value) AS total, sum(quantity) AS items
  FROM carts_table WHERE user_id IS NOT NULL GROUP BY user_id, cart_id),
totals AS (SELECT user_id, sum(total::DECIMAL(18,6)) AS spent, sum(items) AS items FROM per_cart GROUP BY user_id)
SELECT u.user_id, u.first_name, coalesce(t.spent, 0)::DOUBLE AS total_spent,
       coalesce(t.items, 0)::BIGINT AS total_items, u.age, u.city
FROM users_table u LEFT JOIN totals t USING (user_id)
"""

CATEGORY_SALES_BY_LINE_SQL = LOADED_TABLES_CTE + """
SELECT p.category,
       sum(coalesce(c.price::DECIMAL(18,6), 0) * coalesce(c.quantity, 0))::DOUBLE AS total_sales,
       sum(c.quantity)::BIGINT AS total_items_sold
FROM carts_table c JOIN products_table p ON c.product_id = p.product_id
GROUP BY p.category
"""

USER_CATEGORY_SPEND_SQL = LOADED_TABLES_CTE + """
, pc AS (SELECT DISTINCT product_id, category FROM products_table),
lines AS (
  SELECT c.* FROM carts_table c WHERE c.user_id IN (SELECT user_id FROM users_table))
SELECT l.user_id, pc.category,
       sum(coalesce(l.price::DECIMAL(18,6), 0) * coalesce(l.quantity, 0))::DOUBLE AS line_value,
       sum(l.quantity)::BIGINT AS items, count(DISTINCT l.cart_id)::BIGINT AS carts
FROM lines l JOIN pc ON l.product_id = pc.product_id
GROUP BY l.user_id, pc.category
"""

ORPHAN_CART_LINES_SQL = LOADED_TABLES_CTE + """
SELECT cart_id, user_id, product_id, quantity,
       (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users_table)) AS missing_user,
       (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products_table)) AS missing_product
FROM carts_table
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users_table)
   OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products_table)
"""

HOT_USER_SHARE_SQL = LOADED_TABLES_CTE + """
, per_user AS (
  SELECT user_id, count(*) AS lines, sum(total_cart_value::DECIMAL(18,6)) AS spend
  FROM carts_table WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, lines::BIGINT AS lines, lines / (SELECT sum(lines) FROM per_user) AS line_share, spend::DOUBLE AS spend
FROM per_user
"""

CATEGORY_SUMMARY_PER_SNAPSHOT_SQL = LOADED_TABLES_CTE + """
, snaps AS (SELECT DISTINCT snapshot_id AS k FROM cart_feed UNION SELECT DISTINCT snapshot_id FROM product_feed)
SELECT s.k AS snapshot_id, p.category, sum(c.total_cart_value::DECIMAL(18,6))::DOUBLE AS total_sales,
       sum(c.quantity)::BIGINT AS total_items_sold
FROM snaps s
JOIN carts_table c ON c.snapshot_id <= s.k
JOIN products_table p ON p.product_id = c.product_id AND p.snapshot_id <= s.k
GROUP BY s.k, p.category
"""

USER_SPEND_PER_SNAPSHOT_SQL = LOADED_TABLES_CTE + """
, snaps AS (SELECT DISTINCT snapshot_id AS k FROM user_feed UNION SELECT DISTINCT snapshot_id FROM cart_feed),
grid AS (SELECT DISTINCT s.k, u.user_id FROM snaps s JOIN users_table u ON u.snapshot_id <= s.k),
sums AS (
  SELECT g.k, g.user_id, sum(c.total_cart_value::DECIMAL(18,6)) AS spent, sum(c.quantity) AS items
  FROM grid g JOIN carts_table c ON c.user_id = g.user_id AND c.snapshot_id <= g.k GROUP BY g.k, g.user_id)
SELECT g.k AS snapshot_id, g.user_id, coalesce(s.spent, 0)::DOUBLE AS total_spent, coalesce(s.items, 0)::BIGINT AS total_items
FROM grid g LEFT JOIN sums s USING (k, user_id)
"""
