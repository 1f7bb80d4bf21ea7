"""Warehouse tables as Parquet folders with whole-table versions.

Plain Parquet has no MERGE and no atomic replace, and overwriting a folder
that the same plan reads destroys it.  So a table is a folder of versions
``v000001``, ``v000002``, ...; a replace writes the next version in full and
readers take the newest one that holds Spark's ``_SUCCESS`` marker.  A failed
write therefore leaves the previous version readable.  An append to a version
is a folder beside it, ``v000002-<name>``, that counts once it is complete, so
rows of a killed append are never seen.  Old versions are kept; pruning them is an operations
task, not something a load does.

File-system calls go through Hadoop's FileSystem API, so any URI the cluster
can reach (HDFS, object stores, shared mounts) works.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v"


class TableMissing(LookupError):
    """The table has no complete version."""


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    # -- file system -------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Complete versions of a table, oldest first."""
        p, fs = self._fs(self.path(name))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            base = status.getPath().getName()
            if status.isDirectory() and base.startswith(VERSION_PREFIX) and base[1:].isdigit():
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(base[1:]))
        return sorted(out)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/{VERSION_PREFIX}{version:06d}"

    def current_paths(self, name: str) -> list[str]:
        """The newest complete version and the complete appends to it."""
        vs = self.versions(name)
        if not vs:
            return []
        newest = self._version_path(name, vs[-1])
        p, fs = self._fs(self.path(name))
        beside = sorted(s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().startswith(f"{newest.rsplit('/', 1)[1]}-"))
        return [newest, *(path for path in beside if self._exists(f"{path}/_SUCCESS"))]

    def _next_path(self, name: str) -> str:
        p, fs = self._fs(self.path(name))
        taken = [0]
        if fs.exists(p):
            for status in fs.listStatus(p):
                base = status.getPath().getName()
                if base.startswith(VERSION_PREFIX) and base[1:].isdigit():
                    taken.append(int(base[1:]))
        return self._version_path(name, max(taken) + 1)

    # -- tables --------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        paths = self.current_paths(name)
        if not paths:
            raise TableMissing(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def ensure(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table when it has no version; True when created."""
        if self.exists(name):
            return False
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self._next_path(name))
        return True

    def replace(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the table's next version; returns its row count.

        ``df`` may read the current version: the write goes to a new folder.
        """
        obs = Observation(f"replace_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(self._next_path(name))
        return int(obs.get["rows"])

    def write_version(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write the next version in a folder for each value of some columns."""
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(self._next_path(name))

    def folders(self, path: str) -> list[tuple[str, str]]:
        """Name and path of each folder below a path."""
        p, fs = self._fs(path)
        return [(s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]

    def append(self, name: str, df: DataFrame, part: str | None = None) -> int:
        """Add rows to the newest version (a first version when none).

        A ``part`` that is complete already is left as it is, so a repeated
        append with the same name adds nothing.
        """
        paths = self.current_paths(name)
        if not paths:
            return self.replace(name, df)
        target = f"{paths[0]}-{part or uuid.uuid4().hex}"
        while part and self._exists(target):
            if self._exists(f"{target}/_SUCCESS"):
                return 0
            target += "+"  # what a killed append left behind stays unseen
        obs = Observation(f"append_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
        return int(obs.get["rows"])

    def count(self, name: str) -> int:
        return self.read(name).count()

    @cached_property
    def _footers(self) -> SparkSession:
        """A session whose Parquet reader answers from footers; its settings don't touch other reads."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return session

    def largest(self, name: str, key: str) -> DataFrame:
        """Largest value of a column, taken from the statistics in the files' footers; no rows are read."""
        paths = self.current_paths(name)
        if not paths:
            raise TableMissing(name)
        return self._footers.read.parquet(*paths).agg(F.max(key).alias("largest"))

    def max_key(self, name: str, key: str) -> int:
        """Largest key in the table, 0 when empty (the high-water mark).

        A missing table counts as empty; any other read error propagates, so
        an unreadable target is never mistaken for an empty one.
        """
        try:
            value = self.largest(name, key).first()[0]
        except TableMissing:
            return 0
        return int(value) if value is not None else 0

    def is_empty(self, name: str) -> bool:
        try:
            return self.read(name).isEmpty()
        except TableMissing:
            return True
