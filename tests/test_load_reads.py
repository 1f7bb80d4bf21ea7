"""A load computes its batch once and reads only the fields it needs."""

from pyspark.sql import functions as F

from tidewater.pipeline import Pipeline, snapshot_plan
from tidewater.session import new_work_dir
from tidewater.sources.landing import read_landed
from tidewater.specs import USERS
from tidewater.streaming import ingest


def test_a_batch_is_computed_once(spark):
    pipe, seen = Pipeline(spark, new_work_dir(spark, "once")), spark.sparkContext.accumulator(0)
    pipe.setup()

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    for run in range(2):
        # Users made up for the test.
        ids = spark.range(run * 100 + 1, run * 100 + 101, numPartitions=4).withColumnRenamed("id", "user_id")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in USERS.table_schema if f.name != "user_id"]
        batch = ids.select("user_id", *others).mapInArrow(count, USERS.table_schema)
        assert pipe.load(USERS, batch, run * 100) == 100
    assert seen.value == 200 and pipe.wh.count(USERS.table) == 200


def test_stream_reads_only_the_fields_it_loads(spark, data_root, monkeypatch):
    tables, work, read = f"{data_root}/sf0.001", new_work_dir(spark, "fields"), {}

    def noted(spark, path, spec):
        read[spec.name] = spec.record.names
        return read_landed(spark, path, spec)

    monkeypatch.setattr(ingest, "read_landed", noted)
    path = ingest.land_snapshot(spark, tables, f"{work}/raw", *snapshot_plan(spark, tables)[0], first=True)["products"]
    pipe = Pipeline(spark, work)
    ingest.apply_micro_batch(pipe, spark.createDataFrame([("products", path)], ingest.PUBLISHED), reports=False)
    assert pipe.wh.count("products_table") > 0
    assert read == {"products": ["id", "title", "category", "brand", "price"]}
