"""Exact search for the vectors with the largest inner products.

Each shard of the vectors is a ball tree.  A query visits the balls in the
order of the best score that they could hold, and stops where that can't beat
its k-th best score so far, which the shards share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import stash

LEAF = 128
SHARD_ROWS = 16_384
QUERY_BLOCK = 32_768
NONE = np.iinfo(np.int64).min


class BallTree:
    """Balls over the rows of a matrix, halved along the longest spread down to leaves."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.centres, self.radii, self.children, self.leaves = [], [], [], []
        self.ids, self.rows = ids, rows
        self._add(np.arange(len(ids)))

    def _add(self, members: np.ndarray) -> int:
        node, points = len(self.centres), self.rows[members].astype(np.float64)
        centre = points.mean(0)
        self.centres.append(centre)
        self.radii.append(np.sqrt(((points - centre) ** 2).sum(1).max()))
        self.children.append(None)
        self.leaves.append(members if len(members) <= LEAF else None)
        if len(members) > LEAF:
            order = members[np.argsort(points[:, np.ptp(points, 0).argmax()], kind="stable")]
            self.children[node] = self._add(order[: len(order) // 2]), self._add(order[len(order) // 2 :])
        return node

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best scores and ids per query, best first; none below ``floor``, the k-th score known before."""
        norms = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        scores, found = np.full((len(own), k), NONE), np.full((len(own), k), NONE)
        bound = lambda node, q: (queries[q] @ self.centres[node] + norms[q] * self.radii[node]) + norms[q] * 1e-6 + 1e-6
        reach, todo = [], [(0, np.arange(len(own)))]
        while todo:  # balls that no query can gain from are left out with all below them
            node, q = todo.pop()
            best = bound(node, q)
            live = best >= floor[q]
            q, best = q[live], best[live]
            if len(q) and self.children[node]:
                todo += [(child, q) for child in self.children[node]]
            elif len(q):
                reach.append((node, q, best))
        if not reach:
            return scores, found
        nodes = np.concatenate([np.full(len(q), node) for node, q, _ in reach])
        q, best = np.concatenate([x[1] for x in reach]), np.concatenate([x[2] for x in reach])
        order = np.lexsort((-best, q))
        nodes, q, best = nodes[order], q[order], best[order]
        turn = np.arange(len(q)) - np.searchsorted(q, q)
        for step in range(turn.max() + 1):  # in each step, every query visits its next best leaf
            now = np.flatnonzero(turn == step)
            now = now[best[now] >= np.maximum(floor[q[now]], scores[q[now], -1])]
            now = now[np.argsort(nodes[now], kind="stable")]
            for part in np.split(now, np.flatnonzero(np.diff(nodes[now])) + 1):
                if len(part):
                    members, who = self.leaves[nodes[part[0]]], q[part]
                    product = _inner(queries[who], self.rows[members])
                    product[own[who][:, None] == self.ids[members][None, :]] = NONE
                    self._merge(scores, found, who, product, self.ids[members])
        return scores, found

    @staticmethod
    def _merge(scores: np.ndarray, found: np.ndarray, who: np.ndarray, product: np.ndarray, ids: np.ndarray) -> None:
        every = np.concatenate([scores[who], product], 1)
        names = np.concatenate([found[who], np.broadcast_to(ids, product.shape)], 1)
        order = np.lexsort((names, ~every), axis=1)[:, : scores.shape[1]]
        scores[who], found[who] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; through floats where these are exact."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Rows of 64-bit integers; shorter vectors end in zeros."""
    return np.frombuffer(b"".join(v.ljust(width * 8, b"\0") for v in packed), np.int64).reshape(len(packed), width)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ints = [np.floor(np.array(v, np.float64) * 256).astype(np.int64).tobytes() for v in batch["embedding"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(ints, pa.binary())], names=["vec_id", "packed"])


def nearest(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The k rows with the largest inner product for each row that fits ``is_query``.

    ``vectors`` holds vec_id and embedding.  Components count as
    floor(256 * x).  Returns query_id, rank from 1, vec_id and score; ties go
    to the smaller vec_id and a row doesn't find its own id.  Rows with a null
    id, and vectors that are null or hold null, NaN or infinite components,
    take no part; shorter vectors count as ending in zeros.  Rows that share a
    vec_id count as one vector, the first of them in byte order.

    Queries are sent to the shards in blocks of at most about 32,000, so what
    is broadcast stays bounded.  A first look at one shard gives each query a
    k-th score to start from.
    """
    spark = vectors.sparkSession
    sound = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    packed = stash(vectors.where(sound).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(_pack, "vec_id long, packed binary").groupBy("vec_id").agg(F.min("packed").alias("packed")), "vectors")
    rows, width, asked = packed.agg(F.count("*"), F.max(F.octet_length("packed")), F.count(F.when(F.expr(is_query), 1))).first()
    width, shards, blocks = (width or 0) // 8, rows // SHARD_ROWS + 1, asked // QUERY_BLOCK + 1
    sharded = packed.repartition(shards, F.xxhash64("vec_id"))
    results = []
    for block in range(blocks):
        chosen = packed.where(is_query).where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(blocks)) == block).orderBy("vec_id").toPandas()
        if chosen.empty:
            continue
        own, queries = chosen["vec_id"].to_numpy(np.int64), _matrix(chosen["packed"].tolist(), width)

        def search(batches: Iterator[pa.RecordBatch], floor: np.ndarray, own=own, queries=queries) -> Iterator[pa.RecordBatch]:
            floor = floor.copy()
            held: list[pa.RecordBatch] = []
            for batch in [*batches, None]:
                held += [batch] if batch is not None else []
                if held and (batch is None or sum(map(len, held)) >= 2 * SHARD_ROWS):
                    table, held = pa.Table.from_batches(held), []
                    if len(table):
                        tree = BallTree(table["vec_id"].to_numpy(), _matrix(table["packed"].to_pylist(), width))
                        scores, found = tree.search(own, queries, k, floor)
                        floor = np.maximum(floor, scores[:, -1])
                        q, at = np.nonzero(scores != NONE)
                        yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(found[q, at]), pa.array(scores[q, at])], names=["query_id", "vec_id", "score"])

        schema = "query_id long, vec_id long, score long"
        start = np.full(len(own), NONE)
        first = packed.where(F.pmod(F.xxhash64("vec_id", F.lit(9)), F.lit(shards * 8)) == 0)
        seen = first.coalesce(1).mapInArrow(lambda b, s=search, f=start: s(b, f), schema)
        kth = seen.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(f"n >= {k}").toPandas()
        start = start.copy()
        start[np.searchsorted(own, kth["query_id"].to_numpy(np.int64))] = kth["kth"].to_numpy(np.int64)
        # Once a block's matches are stored, nothing holds on to its queries.
        results.append(stash(sharded.mapInArrow(lambda b, s=search, f=start: s(b, f), schema), "matches"))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = results[0]
    for part in results[1:]:
        every = every.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches for every fiftieth vector among all others."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 50 = 0")
