"""Entity specs and schemas.

An entity is data, not code: its feed table, the array that holds its records,
the clean table it loads into, the column mapping, the key and the rule that
decides whether a record may load.  A fourth entity needs a new spec, not new
functions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Thresholds of the load rules.
PRICE_THRESHOLD = 50.0  # products load only when price is strictly above this

# Record schemas of the three feeds (one element of the envelope's array).
USER_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField(
            "address",
            T.StructType(
                [
                    T.StructField("address", T.StringType()),
                    T.StructField("city", T.StringType()),
                    T.StructField("postalCode", T.StringType()),
                    T.StructField("state", T.StringType()),
                ]
            ),
        ),
        T.StructField("updatedAt", T.TimestampType()),
    ]
)

PRODUCT_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock", T.LongType()),
        T.StructField("updatedAt", T.TimestampType()),
    ]
)

CART_LINE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)

CART_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("discountedTotal", T.DoubleType()),
        T.StructField("totalProducts", T.LongType()),
        T.StructField("totalQuantity", T.LongType()),
        T.StructField("products", T.ArrayType(CART_LINE)),
        T.StructField("updatedAt", T.TimestampType()),
    ]
)


def envelope_schema(array_name: str, record: T.StructType) -> T.StructType:
    """Schema of one fetched page: page metadata plus the entity's array."""
    return T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("snapshot_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("page_size", T.IntegerType()),
            T.StructField(array_name, T.ArrayType(record)),
        ]
    )


# Clean table schemas.
USERS_TABLE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("load_timestamp", T.TimestampType()),
    ]
)

PRODUCTS_TABLE = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("load_timestamp", T.TimestampType()),
    ]
)

CARTS_TABLE = T.StructType(
    [
        T.StructField("cart_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("total_cart_value", T.DoubleType()),
        T.StructField("load_timestamp", T.TimestampType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("data_type", T.StringType()),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("last_run_timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)

RAW_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

PAGE_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("skip", T.LongType()),
        *RAW_RESPONSES.fields[2:],
    ]
)


def _pruned(record: T.StructType, paths: list[str]) -> T.StructType:
    """The record with the given dotted fields only, also inside structs and arrays of structs."""
    kept = []
    for field in record:
        below = [p.partition(".")[2] for p in paths if p.partition(".")[0] == field.name]
        kind = field.dataType
        if below and all(below):
            kind = T.ArrayType(_pruned(kind.elementType, below)) if isinstance(kind, T.ArrayType) else _pruned(kind, below)
        kept += [T.StructField(field.name, kind)] * bool(below)
    return T.StructType(kept)


@dataclass(frozen=True)
class EntitySpec:
    """Declarative description of one feed and its clean table.

    columns maps each clean column to the dotted path of the record field it
    copies; for an exploded entity, paths starting with ``line.`` read the
    array element and the others the parent record.
    """

    name: str
    feed_table: str
    array: str
    record: T.StructType
    table: str
    staging_table: str
    key: str
    table_schema: T.StructType
    columns: tuple[tuple[str, str], ...]
    price_rule: bool = False
    explode: str | None = None

    def only(self, *names: str, fields: tuple[str, ...] = ()) -> EntitySpec:
        """The spec limited to some clean columns, so that a scan reads the fields
        these and the load rule need, and the record's ``fields``."""
        columns = tuple(c for c in self.columns if c[0] in {*names, self.key})
        paths = [f"{self.explode}.{p[5:]}" if p.startswith("line.") else p for _, p in columns] + ["id", *fields]
        paths += ["price"] * self.price_rule + [f"{self.explode}.id"] * bool(self.explode)
        table = T.StructType([f for f in self.table_schema if f.name in {"load_timestamp", *(c for c, _ in columns)}])
        return replace(self, columns=columns, record=_pruned(self.record, paths), table_schema=table)

    @property
    def to_load(self) -> EntitySpec:
        """The spec with only the record fields that a load needs."""
        return self.only(*self.table_schema.names)

    @property
    def envelope(self) -> T.StructType:
        return envelope_schema(self.array, self.record)


USERS = EntitySpec(
    name="users",
    feed_table="user_feed",
    array="users",
    record=USER_RECORD,
    table="users_table",
    staging_table="staging_users",
    key="user_id",
    table_schema=USERS_TABLE,
    columns=(
        ("user_id", "id"),
        ("first_name", "firstName"),
        ("last_name", "lastName"),
        ("gender", "gender"),
        ("age", "age"),
        ("street", "address.address"),
        ("city", "address.city"),
        ("postal_code", "address.postalCode"),
    ),
)

PRODUCTS = EntitySpec(
    name="products",
    feed_table="product_feed",
    array="products",
    record=PRODUCT_RECORD,
    table="products_table",
    staging_table="staging_products",
    key="product_id",
    table_schema=PRODUCTS_TABLE,
    columns=(
        ("product_id", "id"),
        ("name", "title"),
        ("category", "category"),
        ("brand", "brand"),
        ("price", "price"),
    ),
    price_rule=True,
)

CARTS = EntitySpec(
    name="carts",
    feed_table="cart_feed",
    array="carts",
    record=CART_RECORD,
    table="carts_table",
    staging_table="staging_carts",
    key="cart_id",
    table_schema=CARTS_TABLE,
    columns=(
        ("cart_id", "id"),
        ("user_id", "userId"),
        ("product_id", "line.id"),
        ("quantity", "line.quantity"),
        ("price", "line.price"),
        ("total_cart_value", "total"),
    ),
    explode="products",
)

ENTITIES: tuple[EntitySpec, ...] = (USERS, PRODUCTS, CARTS)

REPORT_TABLES = ("user_summary", "category_summary", "cart_details")
