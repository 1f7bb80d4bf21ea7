"""Remove passages that an earlier document already holds.

Every window of a fixed number of words is hashed by Rabin-Karp.  Windows
that also occur in a document with a smaller id are removed; overlapping
windows merge into maximal intervals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import mix, split_words, text_slices, window_hashes, windows_within, word_hashes

CHARS_PER_BUCKET = 8_000_000
# A task writes its windows to at most so many buckets; more are reached in further steps.
FAN = 256
GATHERED_BYTES = 32 << 20
PACKED = "bucket int, known boolean, hashes binary, ids binary, versions binary, counts binary, places binary"
SCHEMA = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), *[(c, pa.binary()) for c in ("hashes", "ids", "versions", "counts", "places")]])
SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _runs(ids: np.ndarray, versions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a new document begins, and how many entries each has."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(ids)))


def _pack(bucket: int, known: bool, hashes: np.ndarray, ids: np.ndarray, versions: np.ndarray, places: np.ndarray) -> dict:
    """Windows of one bucket as a row; entries are ordered by document and place, which compress well."""
    first, counts = _runs(ids, versions)
    steps = np.diff(places, prepend=0).astype("<i4")
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T)
    return {
        "bucket": bucket, "known": known, "hashes": hashes.tobytes(), "ids": ids[first].tobytes(), "versions": versions[first].tobytes(),
        "counts": counts.astype(np.int32).tobytes(), "places": pa.compress(planes.tobytes(), "zstd", asbytes=True),
    }


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    counts = np.frombuffer(row["counts"], np.int32)
    total = int(counts.sum())
    planes = np.frombuffer(pa.decompress(row["places"], total * 4, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    places = np.cumsum(np.ascontiguousarray(planes.T).view("<i4").reshape(-1), dtype=np.int64)
    spread = lambda name, kind: np.repeat(np.frombuffer(row[name], kind), counts)
    return np.frombuffer(row["hashes"], np.uint64), spread("ids", np.int64), spread("versions", np.int32), places


def _deal(buckets: int, hashes: np.ndarray | None, ids: np.ndarray, versions: np.ndarray, places: np.ndarray) -> list[dict]:
    """Windows in order of document and place as a row per bucket: by hash or, when known to repeat, by document."""
    value = mix(ids.astype(np.uint64)) if hashes is None else hashes
    bucket = ((value >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order)).tolist()
    parts = [order[lo:hi] for lo, hi in zip(cuts, cuts[1:])]
    sent = lambda part: np.empty(0, np.uint64) if hashes is None else hashes[part]
    return [_pack(int(bucket[part[0]]), hashes is None, sent(part), ids[part], versions[part], places[part]) for part in parts]


def _deal_again(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Gather small rows of a bucket, which follow each other, and deal them to more buckets."""

    def dealt(held: list[dict]) -> pa.RecordBatch:
        rows = []
        for known in (False, True):
            if some := [_unpack(row) for row in held if row["known"] == known]:
                hashes, ids, versions, places = map(np.concatenate, zip(*some))
                order = np.lexsort((places, versions, ids))
                rows += _deal(buckets, None if known else hashes[order], ids[order], versions[order], places[order])
        return pa.RecordBatch.from_pylist(rows, SCHEMA)

    held, size = [], 0
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            if held and (row["bucket"] != held[0]["bucket"] or size > GATHERED_BYTES):
                yield dealt(held)
                held, size = [], 0
            held.append(row)
            size += len(row["hashes"]) + 8 * int(np.frombuffer(row["counts"], np.int32).sum())
    if held:
        yield dealt(held)


def _spread(packed: DataFrame, buckets: int) -> DataFrame:
    """Take rows from the first ``FAN`` buckets to all, so that no task writes a tiny row to each bucket of a large corpus."""
    level = min(buckets, FAN)
    while level < buckets:
        share = F.pmod(F.xxhash64("ids", "places"), F.lit(-(-buckets // level)))
        level = min(level * FAN, buckets)
        packed = packed.repartition("bucket", share).sortWithinPartitions("bucket").mapInArrow(partial(_deal_again, buckets=level), PACKED)
    return packed


def _hash_windows(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows to be counted, by bucket of their hash.

    Of the documents in a slice that hold a window, only the one with the
    smallest id goes on; for the others the window is known to repeat.  So a
    passage that many documents share reaches a bucket once per slice.
    """
    for batch in batches:
        for part in text_slices(batch.sort_by([("doc_id", "ascending"), ("version", "ascending")]), "text"):
            hashes, starts = word_hashes(part["text"])
            at, owner = windows_within(starts, size)
            if not len(at):
                continue
            keys, ids, versions = window_hashes(hashes, size)[at], part["doc_id"].to_numpy()[owner], part["version"].to_numpy()[owner]
            places = at - starts[:-1][owner]
            order = np.argsort(keys, kind="stable")
            ranked = keys[order]
            new = np.ones(len(order), bool)
            new[1:] = ranked[1:] != ranked[:-1]
            least = ids[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
            known = np.empty(len(order), bool)
            known[order] = ids[order] > least
            rows = _deal(buckets, keys[~known], ids[~known], versions[~known], places[~known])
            rows += _deal(buckets, None, ids[known], versions[known], places[known])
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)


def _repeated(table: pa.Table, groups: int) -> pa.Table:
    """Places of the windows of one bucket that a smaller doc_id also has, packed by groups of documents."""
    known, fresh = [], []
    for batch in table.to_batches():
        for row in batch.to_pylist():
            (known if row["known"] else fresh).append(_unpack(row))
    found = [x[1:] for x in known]
    if fresh:
        keys, ids, versions, places = map(np.concatenate, zip(*fresh))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        shared = np.zeros(len(keys), bool)
        shared[1:] = same
        shared[:-1] |= same
        order = order[shared]
        order = order[np.lexsort((ids[order], keys[order]))]
        new = np.ones(len(order), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        if len(order):
            order = order[ids[order] > ids[order[np.flatnonzero(new)]][np.cumsum(new) - 1]]
        found.append((ids[order], versions[order], places[order]))
    ids, versions, places = map(np.concatenate, zip(*found))
    order = np.lexsort((places, versions, ids))
    return pa.Table.from_pylist(_deal(groups, None, ids[order], versions[order], places[order]), SCHEMA)


def _merge(table: pa.Table, size: int) -> pa.Table:
    """Maximal removal intervals of each document of a group."""
    ids, versions, places = map(np.concatenate, zip(*(_unpack(row)[1:] for row in table.to_pylist())))
    order = np.lexsort((places, versions, ids))
    ids, versions, places = ids[order], versions[order], places[order]
    first, counts = _runs(ids, versions)
    spans = [[{"begin": a, "end": b} for a, b in zip(*(x.tolist() for x in intervals(places[at : at + n], size)))] for at, n in zip(first.tolist(), counts.tolist())]
    return pa.table({"doc_id": ids[first], "version": versions[first], "removed": pa.array(spans, SPANS)})


def intervals(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals [begin, end) of words that the windows at ``places`` cover."""
    places = np.unique(places)
    if not len(places):
        return places, places
    gap = np.flatnonzero(np.diff(places) > size)
    return places[np.append(0, gap + 1)], places[np.append(gap, len(places) - 1)] + size


def _remove(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, starts = split_words(part["text"])
            words = pc.cast(words.dictionary, pa.binary()).take(words.indices)
            rows = []
            for k, spans in enumerate(part["removed"].to_pylist()):
                own = words.slice(starts[k], starts[k + 1] - starts[k]).to_pylist()
                kept, last = [], 0
                for span in spans or []:
                    kept += own[last : span["begin"]]
                    last = span["end"]
                kept += own[last:]
                text = b" ".join(kept)
                rows.append((len(own), len(own) - len(kept), spans or [], hashlib.sha256(text).hexdigest(), text if with_text else None))
            n, gone, spans, digests, texts = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, SPANS), pa.array(digests), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "removed", "kept_sha256", "text"],
            )


def remove_repeats(docs: DataFrame, size: int = 50, with_text: bool = True) -> DataFrame:
    """Documents without the passages that one with a smaller doc_id also has.

    A passage is one or more windows of ``size`` words.  Returns doc_id,
    n_words, n_removed, removed (maximal word intervals), kept_sha256 and text
    (the words left, joined by one space; null without ``with_text``).

    A null or empty text has no words.  Rows with a null doc_id keep all their
    words and take none from others.  Rows that share a doc_id take nothing
    from each other.  Windows are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.hash("text"), F.lit(0)).alias("version"), "text")
    chars = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = chars // CHARS_PER_BUCKET + docs.sparkSession.sparkContext.defaultParallelism
    first = min(buckets, FAN)
    packed = docs.where("doc_id is not null and text is not null").mapInArrow(partial(_hash_windows, size=size, buckets=first), PACKED)

    def repeated(bucket: pa.Table) -> pa.Table:
        return _repeated(bucket, first)

    def merged(group: pa.Table) -> pa.Table:
        return _merge(group, size)

    spans = "removed array<struct<begin: long, end: long>>"
    found = _spread(packed, buckets).groupBy("bucket").applyInArrow(repeated, PACKED)
    removed = _spread(found, buckets).groupBy("bucket").applyInArrow(merged, f"doc_id long, version int, {spans}")
    schema = f"doc_id long, n_words long, n_removed long, {spans}, kept_sha256 string, text string"
    return docs.join(removed, ["doc_id", "version"], "left").select("doc_id", "text", "removed").mapInArrow(partial(_remove, with_text=with_text), schema)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed and kept words of every document."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_text=False)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")
