"""Responses kept whole as variants, so that fields no schema knows can be queried."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir
from tidewater.sources.responses import read_responses, with_parse_status
from tidewater.tables import Warehouse

OBJECT = "schema_of_variant({0}) like 'OBJECT<%'"


def variant_records(responses: DataFrame) -> DataFrame:
    """(response_id, data_type, place, record): every record of the usable bodies as a variant."""
    usable = with_parse_status(responses).where("ok").selectExpr("response_id", "data_type", "try_parse_json(body) as body")
    named = usable.lateralJoin(usable.sparkSession.tvf.variant_explode(F.col("body").outer())).where("key = data_type and schema_of_variant(value) like 'ARRAY<%'")
    found = named.select("response_id", "data_type", F.col("value").alias("records"))
    records = found.lateralJoin(found.sparkSession.tvf.variant_explode(F.col("records").outer()))
    return records.where(OBJECT.format("value")).select("response_id", "data_type", F.col("pos").cast("bigint").alias("place"), F.col("value").alias("record"))


def flatten_variants(wh: Warehouse, rows: DataFrame, column: str) -> DataFrame:
    """A row (field, value) for each value within the objects of a variant column, which it replaces.

    Objects are opened level by level until none holds another; names are
    joined by a full stop.  Arrays stay whole, and an empty object has no row.
    """
    keep = [F.col(c) for c in rows.columns if c != column]
    level, depth, flat = rows.select(*keep, F.lit(None).cast("string").alias("field"), F.col(column).alias("value")), 0, None
    while True:
        opened = level.withColumnRenamed("value", "inner").withColumnRenamed("field", "above")
        opened = opened.lateralJoin(opened.sparkSession.tvf.variant_explode(F.col("inner").outer()))
        name = f"level_{depth}"
        wh.replace(name, opened.select(*keep, F.concat_ws(".", "above", "key").alias("field"), "value", F.expr(OBJECT.format("value")).alias("is_object")))
        stored = wh.read(name)
        leaves = stored.where("not is_object").drop("is_object")
        flat = leaves if flat is None else flat.unionByName(leaves)
        level, depth = stored.where("is_object").drop("is_object"), depth + 1
        if level.isEmpty():
            return flat


def typed_values(flat: DataFrame) -> DataFrame:
    """Replace the variant ``value`` by its type and a column for texts, numbers and arrays."""
    text, kind = F.to_json("value"), F.schema_of_variant("value")
    value_type = (
        F.when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        # A variant holds 2.0 as a decimal, but also whole numbers beyond 64 bits.
        .when((kind == "BIGINT") | text.rlike(r"^-?[0-9]{19,}\z"), "integer").otherwise("decimal")
    )
    typed = flat.withColumn("value_type", value_type).withColumn("text", text)
    return typed.select(
        *[c for c in flat.columns if c != "value"], "value_type",
        F.when(F.col("value_type").isin("string", "boolean"), F.expr("try_variant_get(value, '$', 'string')")).alias("text_value"),
        F.when(F.col("value_type").isin("integer", "decimal"), F.col("text").try_cast("double")).alias("number_value"),
        F.when(F.col("value_type") == "array", F.col("text")).alias("array_value"),
    )


def flatten_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every record that the feeds sent, at any depth."""
    wh = Warehouse(spark, new_work_dir(spark, "variants"))
    wh.replace("response_records", variant_records(read_responses(spark, tables_dir)))
    return typed_values(flatten_variants(wh, wh.read("response_records").drop("data_type"), "record"))
