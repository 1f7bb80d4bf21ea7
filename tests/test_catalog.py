"""Tables by name: missing ones are created, existing ones left alone."""

import datetime as dt

from tidewater.catalog import SCHEMAS, create_missing_tables, describe_tables
from tidewater.plans.reports import cart_details
from tidewater.session import new_work_dir
from tidewater.specs import CARTS


def test_set_up_leaves_rows_alone_and_finds_them_again(spark):
    folder = new_work_dir(spark, "catalog")
    create_missing_tables(spark, "shop_one", folder)
    line = (1, 2, 3, 4, 5.0, 20.0, dt.datetime(2026, 6, 1))
    spark.createDataFrame([line, line], CARTS.table_schema).write.insertInto("shop_one.carts_table")
    create_missing_tables(spark, "shop_one", folder)
    found = describe_tables(spark, "shop_one").collect()
    assert {r["table_name"]: r["rows"] for r in found} == {name: 2 * (name == "carts_table") for name in SCHEMAS}
    assert [(r["position"], r["column_name"], r["column_type"]) for r in found if r["table_name"] == "staging_products"] == [
        (1, "product_id", "bigint"), (2, "name", "string"), (3, "category", "string"), (4, "brand", "string"), (5, "price", "double"), (6, "load_timestamp", "timestamp"),
    ]
    # Another catalog over the same folder, as after a restart without a metastore.
    create_missing_tables(spark, "shop_two", folder)
    assert [tuple(r) for r in cart_details(spark.table("shop_two.carts_table")).collect()] == [line[:-1]] * 2
