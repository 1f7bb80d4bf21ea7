"""Warehouse tables in parts by hash of a key, so that a merge rewrites only the parts it changes.

Each version of the table holds the parts that its write changed.  A part
counts as the newest complete version has it, so the files of other parts stay
as they are, and a killed merge leaves the old rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.merge import merge_upsert
from tidewater.tables import Warehouse

PART = "key_part"


@dataclass
class KeyedTable:
    """A table with the columns of ``schema`` in ``parts`` parts.

    The number of parts is fixed for the life of the table.  Choose it so that
    a part is some gigabytes.
    """

    wh: Warehouse
    name: str
    key: str
    schema: T.StructType
    parts: int = 64

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def paths(self) -> dict[int, str]:
        """The folder in which each part is current."""
        found: dict[int, str] = {}
        for version in reversed(self.wh.versions(self.name)):
            for name, path in self.wh.folders(f"{self.wh.path(self.name)}/v{version:06d}"):
                if name.startswith(f"{PART}="):
                    found.setdefault(int(name.split("=")[1]), path)
            if len(found) == self.parts:
                break
        return found

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The current rows, of all parts or some."""
        paths = [path for part, path in sorted(self.paths().items()) if parts is None or part in parts]
        return self.wh.spark.read.schema(self.schema).parquet(*paths) if paths else self.wh.spark.createDataFrame([], self.schema)

    def merge(self, source: DataFrame, combine: Callable[[DataFrame, DataFrame, str], DataFrame] = merge_upsert) -> list[int]:
        """Merge rows into the parts that hold their keys; returns these parts.

        ``combine`` gets the rows of those parts, the source and the key, and
        returns all rows that the parts shall hold.  It may read the source
        more than once, so store a costly one first.
        """
        source = source.select(*self.schema.fieldNames())
        touched = sorted(r[0] for r in source.select(self._part()).distinct().collect())  # at most one row per part
        if touched:
            merged = combine(self.read(touched), source, self.key).withColumn(PART, self._part())
            # Rows of one part come together in as many tasks as their size asks for.
            self.wh.write_version(self.name, merged.hint("rebalance", PART), PART)
        return touched
