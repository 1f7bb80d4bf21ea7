"""Merges that rewrite only the parts they change."""

import pytest
from pyspark.sql import types as T

from tidewater.keyed import KeyedTable
from tidewater.operators.merge import MergeConflict, replace_groups
from tidewater.session import new_work_dir
from tidewater.tables import Warehouse

KV = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


@pytest.fixture
def table(spark):
    table = KeyedTable(Warehouse(spark, new_work_dir(spark, "keyed")), "t", "k", KV, parts=8)
    table.merge(spark.createDataFrame([(i, "old") for i in range(50)] + [(None, "old")], KV))
    return table


def rows(table):
    return sorted((tuple(r) for r in table.read().collect()), key=repr)


def test_a_merge_leaves_other_parts_alone(spark, table):
    before = table.paths()
    touched = table.merge(spark.createDataFrame([(7, "new"), (99, "new"), (None, "new")], KV))
    after = table.paths()
    assert 1 <= len(touched) <= 3
    assert {part for part in after if after[part] != before.get(part)} == set(touched)
    assert rows(table) == sorted([(i, "new" if i == 7 else "old") for i in range(50)] + [(99, "new"), (None, "new"), (None, "old")], key=repr)


def test_a_killed_or_refused_merge_leaves_the_old_rows(spark, table):
    before = rows(table)
    # What a killed write leaves behind has files but no mark of success.
    killed = spark.createDataFrame([(1, "half")], KV)
    killed.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.wh.path('t')}/v000002/key_part=1")
    assert rows(table) == before
    with pytest.raises(MergeConflict):
        table.merge(spark.createDataFrame([(1, "x"), (1, "y")], KV))
    assert rows(table) == before
    table.merge(spark.createDataFrame([(1, "x")], KV))
    assert (1, "x") in rows(table)


def test_groups_are_replaced_whole_and_empty_tables_work(spark):
    table = KeyedTable(Warehouse(spark, new_work_dir(spark, "keyed")), "t", "k", KV, parts=4)
    assert rows(table) == [] and table.merge(spark.createDataFrame([], KV)) == []
    table.merge(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], KV), replace_groups)
    table.merge(spark.createDataFrame([(1, "x")], KV), replace_groups)
    assert rows(table) == [(1, "x"), (2, "c")]
