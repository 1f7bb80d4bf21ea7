"""Connected components of a distributed list of links, by union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import stash


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in the links, and the smallest id that each is linked to."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(at[: len(a)].tolist(), at[len(a) :].tolist()):
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    return ids, ids[[root(x) for x in range(len(ids))]]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by as few that join the same ids."""
    for batch in batches:
        ids, roots = union_find(batch["a"].to_numpy(), batch["b"].to_numpy())
        kept = ids != roots
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(roots[kept])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b) but the smallest of each component, which is its name.

    Tasks first merge their own links by union-find.  Then every id hands its
    larger and its smaller neighbours on to its smallest one, in turns, until
    each is linked to the smallest id of its component and nothing else.  The
    number of turns grows with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = stash(links.mapInArrow(_forest, "a long, b long").distinct(), "links")
    while True:
        # Larger neighbours of an id move to the smallest neighbour of that id.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then smaller neighbours do.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        moved = stash(smaller.distinct(), "links")
        # Done when each id has one link and no id is both an end and a start.
        ends = moved.select(F.col("a").alias("id"), F.lit(1).alias("n")).unionByName(moved.select(F.col("b").alias("id"), F.lit(0).alias("n")).distinct())
        if ends.groupBy("id").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).where("n > 1 or (n = 1 and rows > 1)").isEmpty():
            return moved.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links = moved
