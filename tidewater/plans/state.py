"""The clean tables as they stand after loading snapshots in order.

``loaded_tables`` expresses the whole multi-snapshot incremental load as one
lazy plan per entity (see ``operators.marks``): no driver loop, no table
writes.  Reports and audits build on it; the write pipeline in
``tidewater.pipeline`` produces the same rows, table by table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.clean import to_clean_rows
from tidewater.operators.marks import loaded_records, run_time, snapshot_marks
from tidewater.sources.feeds import read_feed, unwrap
from tidewater.specs import CARTS, ENTITIES, PRODUCTS, USERS, EntitySpec


@dataclass
class EntityLoad:
    spec: EntitySpec
    envelopes: DataFrame
    records: DataFrame
    marks: DataFrame  # one row per snapshot: snapshot_max, mark_before, mark_after, run_ts
    loaded: DataFrame  # clean rows with snapshot_id in front


def run_times(envelopes: DataFrame) -> DataFrame:
    """Run time per snapshot: its earliest fetch, truncated to the second."""
    return envelopes.groupBy("snapshot_id").agg(run_time().alias("run_ts"))


def entity_load(spark: SparkSession, tables_dir: str, spec: EntitySpec, upto: int | None = None) -> EntityLoad:
    """Incremental load of one entity over all its snapshots (or those up to
    ``upto``), in snapshot order."""
    envelopes = read_feed(spark, tables_dir, spec)
    if upto is not None:
        envelopes = envelopes.where(F.col("snapshot_id") <= F.lit(upto))
    records = unwrap(envelopes, spec)
    marks = snapshot_marks(envelopes, spec)
    loaded = to_clean_rows(loaded_records(records, marks, spec), spec, F.col("run_ts"), keep=("snapshot_id",))
    return EntityLoad(spec, envelopes, records, marks, loaded)


def loaded_tables(spark: SparkSession, tables_dir: str, specs=ENTITIES, upto: int | None = None) -> dict[str, EntityLoad]:
    return {s.name: entity_load(spark, tables_dir, s, upto) for s in specs}


def table_rows(load: EntityLoad) -> DataFrame:
    """The clean table's own columns (drops the snapshot lineage column)."""
    return load.loaded.select(*load.spec.table_schema.fieldNames())


def users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_rows(entity_load(spark, tables_dir, USERS))


def products_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_rows(entity_load(spark, tables_dir, PRODUCTS))


def carts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_rows(entity_load(spark, tables_dir, CARTS))
