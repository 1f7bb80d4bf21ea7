"""Feed envelopes: read pages and unwrap them into records.

A feed table holds one row per fetched page (envelope) with the entity's
records in an array column.  Unwrapping is a narrow ``posexplode``: no shuffle,
and a null or empty array gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import in_utc
from tidewater.specs import EntitySpec


def read_feed(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """The entity's envelope table with its declared schema."""
    return in_utc(spark).read.schema(spec.envelope).parquet(f"{tables_dir}/{spec.feed_table}.parquet")


def unwrap(envelopes: DataFrame, spec: EntitySpec, keep: tuple[str, ...] = ("snapshot_id", "page_id", "fetched_at")) -> DataFrame:
    """One row per record: the envelope columns in ``keep``, the record's
    position in its array as ``pos`` and the record itself as ``r``."""
    return envelopes.select(*keep, F.posexplode(spec.array).alias("pos", "r"))


def record_count(spec: EntitySpec) -> Column:
    """Records in one envelope; a missing array counts 0."""
    return F.coalesce(F.size(F.col(spec.array)).cast("bigint"), F.lit(0).cast("bigint"))
