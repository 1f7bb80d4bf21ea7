"""Fields of any response, clustered files and lists for offers."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, normalise
from tidewater.plans import offers
from tidewater.plans.clustered import clustered_cart_details, store_clustered, stored_files
from tidewater.plans.reports import cart_details_job
from tidewater.session import new_work_dir
from tidewater.sources.variants import flatten_variants, typed_values, variant_records
from tidewater.specs import RAW_RESPONSES
from tidewater.tables import Warehouse


def test_fields_at_any_depth(spark):
    # The responses are made up for the test; "loyalty" is in no schema.
    bodies = [
        '{"users": [{"id": 1, "loyalty": {"tier": {"name": "gold", "since": null}, "points": 2.0, "none": {}}}, 5, {"tags": [1, {"a": 2}], "ok": true}]}',
        '{"users": [{"id": 2}',
        '{"Users": [{"id": 3}]}',
    ]
    rows = [(i, "users", "u", None, 200, body, None) for i, body in enumerate(bodies)] + [(9, "users", "u", None, 500, bodies[0], None)]
    wh = Warehouse(spark, new_work_dir(spark, "variants"))
    records = variant_records(spark.createDataFrame(rows, RAW_RESPONSES))
    found = typed_values(flatten_variants(wh, records.drop("data_type"), "record"))
    assert {tuple(r) for r in found.collect()} == {
        (0, 0, "id", "integer", None, 1.0, None),
        (0, 0, "loyalty.tier.name", "string", "gold", None, None),
        (0, 0, "loyalty.tier.since", "null", None, None, None),
        (0, 0, "loyalty.points", "decimal", None, 2.0, None),
        (0, 2, "tags", "array", None, None, '[1,{"a":2}]'),
        (0, 2, "ok", "boolean", "true", None, None),
    }


@pytest.mark.parametrize("job,sql", [(offers.stock_cover, offers.STOCK_COVER_SQL), (offers.customer_segments, offers.CUSTOMER_SEGMENTS_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_offers_match_sql(spark, data_root, scale, job, sql):
    df = job(spark, f"{data_root}/{scale}")
    result = duck(f"{data_root}/{scale}").execute(sql)
    assert df.columns == [d[0] for d in result.description]
    assert normalise(df.collect(), df.columns) == normalise(result.fetchall(), df.columns)


def test_files_cover_their_own_carts(spark):
    wh = Warehouse(spark, new_work_dir(spark, "clustered"))
    # Cart 7 alone has more lines than a file takes.
    lines = spark.range(300).selectExpr("if(id < 120, 7, id div 4) as cart_id", "id % 9 as product_id", "id as quantity")
    store_clustered(wh, "lines", lines, file_rows=40)
    files = stored_files(wh, "lines").orderBy("file").collect()
    assert [f["file"] for f in files] == list(range(1, len(files) + 1)) and sum(f["rows"] for f in files) == 300
    assert all(a["last_cart"] < b["first_cart"] for a, b in zip(files, files[1:]))
    assert all(f["rows"] <= 40 or f["first_cart"] == f["last_cart"] for f in files)
    path = wh.read("lines").where("cart_id = 50").select(F.input_file_name()).distinct()
    assert path.count() == 1


def test_clustered_report_holds_every_line(spark, data_root):
    tables = f"{data_root}/sf0.01"
    files = clustered_cart_details(spark, tables).collect()
    assert sum(f["rows"] for f in files) == cart_details_job(spark, tables).count()
