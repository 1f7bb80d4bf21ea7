"""The raw zone: envelopes landed unchanged as JSON lines.

Layout: ``<root>/<entity>/load_kind=<baseline|incremental>/batch=<label>/``,
one JSON object per envelope, compressed.  Spark's commit protocol publishes a batch's
files together and marks it with ``_SUCCESS``; readers only take batches that
carry the marker.  Timestamps are written to the microsecond so that reading
a landed envelope back with the feed's schema returns exactly the stored
array.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.feeds import record_count
from tidewater.specs import EntitySpec

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"}
# A compressed file is read by one task, so a large batch is cut into several.
STORAGE_OPTIONS = {"compression": "snappy", "maxRecordsPerFile": "4000"}


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def batch_path(root: str, entity: str, kind: str, label: str) -> str:
    return f"{root}/{entity}/load_kind={kind}/batch={label}"


def _publish(spark: SparkSession, root: str, spec: EntitySpec, path: str) -> None:
    """Announce a complete batch in a small file that appears at once; streams follow these."""
    name = "-".join([spec.name, *path.split("/")[-2:]])
    target = f"{root}/published/{name}.json"
    if not _exists(spark, target):
        hidden, fs = _fs(spark, f"{root}/published/.{name}.{uuid.uuid4().hex}")
        out = fs.create(hidden)
        out.write(bytearray(json.dumps({"data_type": spec.name, "path": path}).encode()))
        out.close()
        fs.rename(hidden, _fs(spark, target)[0])


def land_envelopes(envelopes: DataFrame, spec: EntitySpec, root: str, kind: str, label: str, mended: bool = False) -> tuple[str, int, int]:
    """Write one run's envelopes; returns (path, pages, records).

    A batch that an earlier attempt of the run has landed is used as it is,
    unless this one is ``mended``: then it lands beside the other.
    What a killed attempt left behind stays invisible, and this one takes a
    folder of its own.
    """
    spark, first = envelopes.sparkSession, batch_path(root, spec.name, kind, label)
    counts = F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum(record_count(spec)), F.lit(0)).alias("records")
    path, attempt = first, 1
    while _exists(spark, path):
        if not mended and _exists(spark, f"{path}/_SUCCESS"):
            _publish(spark, root, spec, path)
            landed = read_landed(spark, path, spec).agg(*counts).first()
            return path, int(landed["pages"]), int(landed["records"])
        attempt += 1
        path = f"{first}.{attempt}"
    obs = Observation(f"land_{spec.name}")
    envelopes.observe(obs, *counts).write.mode("errorifexists").options(**JSON_OPTIONS, **STORAGE_OPTIONS).json(path)
    stats = obs.get
    _publish(spark, root, spec, path)
    return path, int(stats["pages"]), int(stats["records"])


def read_landed(spark: SparkSession, path: str, spec: EntitySpec) -> DataFrame:
    """Read a landed batch back with the feed's schema.  FAILFAST: a corrupt
    file raises instead of reading as 'no new data'."""
    return spark.read.schema(spec.envelope).options(mode="FAILFAST", **JSON_OPTIONS).json(path)


def landed_batches(spark: SparkSession, root: str, spec: EntitySpec) -> list[str]:
    """Folders of the entity's complete batches."""
    p, fs = _fs(spark, f"{root}/{spec.name}/load_kind=*/batch=*/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(p) or [])


def read_raw_zone(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    """Every complete batch of an entity, with load_kind and batch from the
    folder names (partition discovery)."""
    return (
        spark.read.schema(spec.envelope)
        .options(mode="FAILFAST", basePath=f"{root}/{spec.name}", **JSON_OPTIONS)
        .json(landed_batches(spark, root, spec))
    )
