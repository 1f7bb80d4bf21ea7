"""Jobs that load one entity give the rows of the whole load."""

import pytest

from tidewater.plans import runs
from tidewater.plans.state import loaded_tables, table_rows


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name,job", [("users", runs.load_users_table), ("products", runs.load_products_table), ("carts", runs.load_carts_table)])
def test_one_table_load(spark, data_root, name, job):
    tables = f"{data_root}/sf0.001"
    assert same_rows(job(spark, tables).drop("load_timestamp"), table_rows(loaded_tables(spark, tables)[name]).drop("load_timestamp"))


def test_staged_batch_is_the_newest_load(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lines = loaded_tables(spark, tables)["carts"].loaded
    newest = lines.where(lines.snapshot_id == lines.agg({"snapshot_id": "max"}).first()[0]).drop("snapshot_id", "load_timestamp")
    assert same_rows(runs.stage_batch(spark, tables).drop("load_timestamp"), newest)


def test_load_reports_nulls(spark, data_root, caplog):
    nulls = {(r["table_name"], r["column_name"]): r["null_count"] for r in runs.required_columns_check(spark, f"{data_root}/odd").collect()}
    runs.load_users_table(spark, f"{data_root}/odd")
    assert bool(sum(n for (table, _), n in nulls.items() if table == "users_table")) == ("required columns of users_table" in caplog.text)
