"""Raw HTTP responses of the feed: validate, count and parse bodies.

A body is usable only when the status is 200 and the text is exactly one
complete JSON object.  Spark's JSON parser stops after the first value, so the
body is parsed wrapped in ``[`` ``]``: trailing garbage or a second value then
breaks the array, and a truncated body stays unparsable.  All of it runs in
the JVM on the executors, one body per row; a body never has to fit anywhere
but in its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import in_utc
from tidewater.specs import CART_LINE, CART_RECORD, ENTITIES, RAW_RESPONSES

# Only the entity arrays are needed to count records; elements stay unparsed text.
_COUNT_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(s.array, T.ArrayType(T.StringType())) for s in ENTITIES])
)


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_utc(spark).read.schema(RAW_RESPONSES).parquet(f"{tables_dir}/raw_responses.parquet")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def wrapped(body: Column, schema: T.DataType) -> Column:
    """The body as the only element of an array, or null unless it is one complete value.

    The parser ignores what follows a complete value, so the body must also
    stand as a field that another one follows.
    """
    followed = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), "body string, end int", STRICT)
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), schema, STRICT)
    return F.when(followed["end"] == 1, alone)


def with_parse_status(responses: DataFrame) -> DataFrame:
    """Adds ``ok`` and ``record_count`` (records in the array named after the
    response's data_type; 0 when missing or empty; null when not ok), plus a
    quarantine ``reason`` for responses that are not ok."""
    parsed = F.col("_p").getItem(0)
    is_object = F.coalesce(F.size(F.col("_p")) == 1, F.lit(False)) & parsed.isNotNull()
    ok = F.coalesce(F.col("http_status") == F.lit(200), F.lit(False)) & is_object
    count = F.lit(None).cast("bigint")
    for spec in ENTITIES:
        count = F.when(
            F.col("data_type") == F.lit(spec.array),
            F.coalesce(F.size(parsed.getField(spec.array)).cast("bigint"), F.lit(0).cast("bigint")),
        ).otherwise(count)
    count = F.when(F.col("data_type").isin([s.array for s in ENTITIES]), count).otherwise(F.lit(0).cast("bigint"))
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(~F.coalesce(F.col("http_status") == F.lit(200), F.lit(False)), F.lit("http_error"))
        .when(~ok, F.lit("malformed_json"))
    )
    return (
        responses.withColumn("_p", wrapped(F.col("body"), _COUNT_SCHEMA))
        .withColumn("ok", ok)
        .withColumn("record_count", F.when(F.col("ok"), count))
        .withColumn("reason", reason)
        .drop("_p")
    )


def parse_feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_parse_status(read_responses(spark, tables_dir)).select("response_id", "data_type", "ok", "record_count")


def quarantined(responses: DataFrame) -> DataFrame:
    """Responses that cannot be loaded, with one reason each."""
    return with_parse_status(responses).where(~F.col("ok")).select("response_id", "data_type", "http_status", "reason")


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the responses that cannot be loaded aside, with their reason,
    and return the quarantine table."""
    from tidewater.session import new_work_dir
    from tidewater.tables import Warehouse

    wh = Warehouse(spark, new_work_dir(spark, "quarantine"))
    wh.replace("quarantine", quarantined(read_responses(spark, tables_dir)))
    return wh.read("quarantine")


# Cart lines as read from a body: quantity is read as text so that a whole
# number written as 2.0 converts exactly instead of failing the field.
_LINE_TEXT = T.StructType(
    [
        f if f.name != "quantity" else T.StructField("quantity", T.StringType())
        for f in CART_LINE.fields
    ]
)
_CART_TEXT = T.StructType(
    [f if f.name != "products" else T.StructField("products", T.ArrayType(_LINE_TEXT)) for f in CART_RECORD.fields]
)
_CART_BODY = T.ArrayType(T.StructType([T.StructField("carts", T.ArrayType(_CART_TEXT))]))


def whole_number(text: Column) -> Column:
    """Integer value of a numeric text whose fraction part is zero, else null."""
    d = text.try_cast(T.DecimalType(38, 10))
    return F.when(d == F.floor(d), d.cast("bigint"))


def response_cart_lines(responses: DataFrame) -> DataFrame:
    """One row per line of every cart in every ok carts body."""
    ok = with_parse_status(responses.where(F.col("data_type") == F.lit("carts"))).where(F.col("ok"))
    carts = ok.select("response_id", F.explode(wrapped(F.col("body"), _CART_BODY).getItem(0).getField("carts")).alias("c"))
    lines = carts.select("response_id", "c", F.explode("c.products").alias("l"))
    return lines.select(
        "response_id",
        F.col("c.id").alias("cart_id"),
        F.col("c.userId").alias("user_id"),
        F.col("l.id").alias("product_id"),
        whole_number(F.col("l.quantity")).alias("quantity"),
        F.col("l.price").alias("price"),
        F.col("c.total").alias("total_cart_value"),
    )


def parse_response_cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_cart_lines(read_responses(spark, tables_dir))


def failed_responses_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_responses(spark, tables_dir).groupBy("data_type", "http_status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("error").alias("with_error"),
        F.count(F.when(F.col("body").isNull(), 1)).alias("empty_body"),
    )


# Reference SQL (DuckDB).  json_valid is strict: one value, no trailing text.
_OK = "(http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT')"

PARSE_FEED_RESPONSES_SQL = f"""
SELECT response_id, data_type, coalesce({_OK}, false) AS ok,
       CASE WHEN coalesce({_OK}, false) THEN
         coalesce(CASE WHEN json_type(body::JSON -> data_type) = 'ARRAY' THEN json_array_length(body::JSON -> data_type) END, 0)::BIGINT
       END AS record_count
FROM raw_responses
"""

QUARANTINE_BAD_RESPONSES_SQL = f"""
SELECT response_id, data_type, http_status,
       CASE WHEN body IS NULL THEN 'no_body' WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
            ELSE 'malformed_json' END AS reason
FROM raw_responses WHERE NOT coalesce({_OK}, false)
"""

FAILED_RESPONSES_BY_STATUS_SQL = """
SELECT data_type, http_status, count(*) AS responses, count(error) AS with_error,
       count(*) FILTER (WHERE body IS NULL) AS empty_body
FROM raw_responses GROUP BY ALL
"""

PARSE_RESPONSE_CART_LINES_SQL = f"""
WITH ok AS (SELECT response_id, body::JSON AS j FROM raw_responses WHERE data_type = 'carts' AND coalesce({_OK}, false)),
c AS (SELECT response_id, unnest(from_json(j -> 'carts', '["json"]')) AS c FROM ok),
l AS (SELECT response_id, c, unnest(from_json(c -> 'products', '["json"]')) AS l FROM c)
SELECT response_id, (c ->> 'id')::BIGINT AS cart_id, (c ->> 'userId')::BIGINT AS user_id,
       (l ->> 'id')::BIGINT AS product_id,
       CASE WHEN (l ->> 'quantity')::DECIMAL(38,10) = floor((l ->> 'quantity')::DECIMAL(38,10))
            THEN (l ->> 'quantity')::DECIMAL(38,10)::BIGINT END AS quantity,
       (l ->> 'price')::DOUBLE AS price, (c ->> 'total')::DOUBLE AS total_cart_value
FROM l
"""
