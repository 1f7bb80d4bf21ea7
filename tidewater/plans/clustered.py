"""Cart lines stored in files that each cover their own range of carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordered import running_total
from tidewater.plans.reports import cart_details
from tidewater.plans.state import entity_load, table_rows
from tidewater.session import new_work_dir
from tidewater.specs import CARTS
from tidewater.tables import Warehouse

FILE_ROWS = 100_000


def store_clustered(wh: Warehouse, name: str, lines: DataFrame, file_rows: int = FILE_ROWS) -> None:
    """Replace a table of cart lines by files sorted by cart and product.

    A file takes the carts that begin in the same stretch of half of
    ``file_rows`` lines; a cart with more lines than that has its own.  So no
    cart is in two files, and reading a few carts opens a few files.
    """
    sizes = lines.groupBy("cart_id").agg(F.count("*").alias("lines"))
    half = file_rows // 2
    placed = running_total(wh, sizes, "cart_id", "lines").select("cart_id", F.expr(f"2 * (before div {half}) + int(lines > {half})").alias("stretch"))
    # Two large carts never begin in one stretch, and small ones that follow a large one begin in a later stretch.
    sorted_lines = lines.join(placed, "cart_id").repartition("stretch").sortWithinPartitions("stretch", "cart_id", "product_id")
    wh.write_version(name, sorted_lines, "stretch")


def stored_files(wh: Warehouse, name: str) -> DataFrame:
    """The files of a clustered table in order, with their range of carts and number of rows."""
    stored = wh.read(name).groupBy(F.input_file_name().alias("path")).agg(F.min("cart_id").alias("first_cart"), F.max("cart_id").alias("last_cart"), F.count("*").alias("rows"))
    numbered = running_total(wh, stored.withColumn("one", F.lit(1)), "first_cart", "one")
    return numbered.select((F.col("before") + 1).alias("file"), "first_cart", "last_cart", "rows")


def clustered_cart_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all loaded cart lines clustered by cart and list the files."""
    wh = Warehouse(spark, new_work_dir(spark, "clustered"))
    lines = table_rows(entity_load(spark, tables_dir, CARTS.only(*CARTS.table_schema.names)))
    store_clustered(wh, "cart_details", cart_details(lines, sort=False))
    return stored_files(wh, "cart_details")
