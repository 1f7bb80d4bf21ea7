"""Warehouse tables by name, in Spark's session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.specs import ENTITIES, RUN_LOG

SCHEMAS = {"pipeline_metadata": RUN_LOG} | {name: s.table_schema for s in ENTITIES for name in (s.table, s.staging_table)}


def create_missing_tables(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database and those of its tables that don't exist.

    Each table lies in its own folder below ``folder``.  Existing tables keep
    their rows, and so do folders that a new catalog doesn't know yet.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    for name, schema in SCHEMAS.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet LOCATION '{folder}/{name}'")


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every warehouse table, read by name, with the table's number of rows."""
    found = []
    for name in SCHEMAS:
        table = spark.table(f"`{database}`.`{name}`")
        rows = table.count()
        found += [(name, k, f.name, f.dataType.simpleString(), rows) for k, f in enumerate(table.schema, 1)]
    return spark.createDataFrame(found, "table_name string, position int, column_name string, column_type string, rows bigint")
