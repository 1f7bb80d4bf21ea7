"""Reports kept current from stored sums instead of rebuilt from all cart lines.

Each update sums the new cart lines once per user and once per product and
adds these sums to two tables.  It then works out only the report rows that
the new lines, users and products change.

The tables of sums say up to which cart they go, and are never written twice
for the same carts.  The marks of an update are written last, so one that was
killed is done again from where the sums stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.keyed import KeyedTable
from tidewater.operators.merge import replace_groups
from tidewater.pipeline import Pipeline, snapshot_feeds, snapshot_plan
from tidewater.plans.loaded_sql import LOADED_TABLES_CTE
from tidewater.plans.reports import category_summary_from, from_line_totals, product_totals, user_totals
from tidewater.session import new_work_dir
from tidewater.specs import CARTS, PRODUCTS, USERS
from tidewater.tables import TableMissing, Warehouse

MARKS = "report_marks"
CHANGES = "report_changes"
CHANGE_COLUMNS = "snapshot_id bigint, report string, report_key string, total double, items bigint"
USER_SUMMARY = "user_id bigint, first_name string, total_spent double, total_items bigint, age bigint, city string, last_updated timestamp"


def _mark(wh: Warehouse, table: str, column: str) -> int:
    """The largest value stored, 0 when there is none."""
    return wh.max_key(table, column)


def add_sums(wh: Warehouse, name: str, carts: DataFrame, totals: Callable[[DataFrame], DataFrame]) -> None:
    """Add the sums of the cart lines that a table of sums doesn't cover yet."""
    fresh = carts.where(F.col(CARTS.key) > _mark(wh, name, "upto"))
    upto = fresh.agg(F.max(CARTS.key)).first()[0]
    rows = totals(fresh).withColumn("upto", F.lit(upto).cast("bigint"))
    wh.ensure(name, rows.schema)
    if upto is not None:
        wh.append(name, rows, f"upto{upto}")


def stored_sums(wh: Warehouse, name: str, key: str, keys: DataFrame) -> DataFrame:
    """All sums so far of some keys."""
    sums = wh.read(name)
    amounts = [c for c in sums.columns if c not in (key, "upto")]
    return sums.join(keys, key, "left_semi").groupBy(key).agg(*[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in amounts])


def user_summary_table(wh: Warehouse, parts: int = 64) -> KeyedTable:
    return KeyedTable(wh, "user_summary_current", USERS.key, T.StructType.fromDDL(USER_SUMMARY), parts)


def update_reports(wh: Warehouse, snapshot_id: int, parts: int = 64) -> DataFrame:
    """Bring both reports up to date with the clean tables, and return the rows that changed.

    The user report is merged into the parts that hold changed users.  The
    category report is small and replaced.  A repeated update changes nothing.
    """
    wh.ensure(CHANGES, T.StructType.fromDDL(CHANGE_COLUMNS))
    carts, users, products = wh.read(CARTS.table), wh.read(USERS.table), wh.read(PRODUCTS.table)
    add_sums(wh, "user_sums", carts, user_totals)
    add_sums(wh, "product_sums", carts, lambda lines: product_totals(lines).drop("line_exact", "line_odd"))
    try:
        old = wh.read(MARKS).agg(*[F.max(c).alias(c) for c in ("users", "products", "carts")]).first()
        marks = {c: old[c] or 0 for c in ("users", "products", "carts")}
    except TableMissing:
        marks = dict.fromkeys(("users", "products", "carts"), 0)
    now = {"users": _mark(wh, USERS.table, USERS.key), "products": _mark(wh, PRODUCTS.table, PRODUCTS.key), "carts": _mark(wh, "user_sums", "upto")}
    now["carts"] = max(now["carts"], _mark(wh, "product_sums", "upto"))
    if now == marks:
        return wh.read(CHANGES).where(F.col("snapshot_id") == snapshot_id)

    gained = wh.read("user_sums").where(F.col("upto") > marks["carts"]).select(USERS.key)
    changed = users.where(F.col(USERS.key) > marks["users"]).select(USERS.key).unionByName(gained).distinct()
    rows = from_line_totals(users.join(changed, USERS.key, "left_semi"), stored_sums(wh, "user_sums", USERS.key, changed))
    wh.replace("changed_users", rows)

    # A category gains pairs of a line and a product from new lines of any product and from old lines of new ones.
    gained = wh.read("product_sums").where(F.col("upto") > marks["carts"]).select(PRODUCTS.key)
    sold = wh.read("product_sums").select(PRODUCTS.key)
    late = products.where(F.col(PRODUCTS.key) > marks["products"]).join(sold, PRODUCTS.key, "left_semi").select(PRODUCTS.key)
    kinds = products.join(gained.unionByName(late), PRODUCTS.key, "left_semi").select(F.col("category").alias("kind")).distinct()
    within = products.join(kinds, F.expr("category <=> kind"), "left_semi").select(PRODUCTS.key, "category")
    sums = stored_sums(wh, "product_sums", PRODUCTS.key, within.select(PRODUCTS.key))
    wh.replace("changed_categories", category_summary_from(within.join(sums, PRODUCTS.key), F.current_timestamp()))

    people, kinds = wh.read("changed_users"), wh.read("changed_categories")
    user_summary_table(wh, parts).merge(people, replace_groups)
    if wh.exists("category_summary_current"):
        others = wh.read("category_summary_current").alias("old").join(kinds.alias("new"), F.expr("old.category <=> new.category"), "left_anti")
        kinds = others.unionByName(kinds)
    wh.replace("category_summary_current", kinds)

    once = people.groupBy(USERS.key).agg(F.first("total_spent").alias("total"), F.first("total_items").alias("items"))
    changes = once.select(F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), F.lit("user_summary").alias("report"), F.col(USERS.key).cast("string").alias("report_key"), "total", "items")
    changes = changes.unionByName(wh.read("changed_categories").select(
        F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), F.lit("category_summary").alias("report"), F.col("category").alias("report_key"),
        F.coalesce("total_sales", F.lit(0.0)).alias("total"), F.coalesce("total_items_sold", F.lit(0)).cast("bigint").alias("items"),
    ))
    step = "-".join(str(now[c]) for c in ("users", "products", "carts"))
    wh.append(CHANGES, changes, step)
    final = wh.spark.createDataFrame([tuple(now.values())], "users bigint, products bigint, carts bigint")
    wh.ensure(MARKS, final.schema)
    wh.append(MARKS, final, step)
    return wh.read(CHANGES).where(F.col("snapshot_id") == snapshot_id)


def incremental_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report rows that each snapshot's load changes, with their new totals."""
    pipe = Pipeline(spark, new_work_dir(spark, "increments"))
    for snapshot_id, run_ts in snapshot_plan(spark, tables_dir):
        pipe.run_snapshot(snapshot_feeds(spark, tables_dir, snapshot_id), snapshot_id, run_ts, reports=False)
        update_reports(pipe.wh, snapshot_id)
    return pipe.wh.read(CHANGES)


# The rows of each report that each snapshot adds or gives a new line or pair, with their totals by then.
INCREMENTAL_REPORTS_SQL = LOADED_TABLES_CTE + """,
people AS (SELECT user_id, min(snapshot_id) AS since FROM users_table GROUP BY user_id),
user_steps AS (
  SELECT user_id, since AS snapshot_id FROM people
  UNION SELECT user_id, snapshot_id FROM carts_table JOIN people USING (user_id) WHERE snapshot_id >= since),
pairs AS (
  SELECT p.category, greatest(p.snapshot_id, c.snapshot_id) AS snapshot_id, c.total_cart_value, c.quantity
  FROM products_table p JOIN carts_table c USING (product_id)),
category_steps AS (SELECT DISTINCT category, snapshot_id FROM pairs)
SELECT s.snapshot_id, 'user_summary' AS report, s.user_id::VARCHAR AS report_key,
       coalesce(sum(c.total_cart_value::DECIMAL(18, 6)), 0)::DOUBLE AS total, coalesce(sum(c.quantity), 0)::BIGINT AS items
FROM user_steps s LEFT JOIN carts_table c ON c.user_id = s.user_id AND c.snapshot_id <= s.snapshot_id
GROUP BY s.snapshot_id, s.user_id
UNION ALL
SELECT s.snapshot_id, 'category_summary', s.category,
       coalesce(sum(p.total_cart_value::DECIMAL(18, 6)), 0)::DOUBLE, coalesce(sum(p.quantity), 0)::BIGINT
FROM category_steps s JOIN pairs p ON p.category IS NOT DISTINCT FROM s.category AND p.snapshot_id <= s.snapshot_id
GROUP BY s.snapshot_id, s.category
"""
