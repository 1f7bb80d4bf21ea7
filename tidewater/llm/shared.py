"""Words, hashes and intermediate tables that the corpus jobs share.

A word is a run of characters other than ASCII white space.  Words and
windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tidewater.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 6 << 20


def quoted(name: str) -> str:
    """A column name that may hold dots or back-ticks, as Spark reads it."""
    return f"`{name.replace('`', '``')}`"


def stash(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs the tasks it ran and not
    the steps before, and later readers don't compute the table again.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``limit`` bytes of text, to bound memory."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)
    # Worker processes outlive their tasks, so freed memory goes back to the system.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, and where each text's words begin (one entry more than texts)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(real)])
    return words.filter(pa.array(real)).dictionary_encode(), before[starts - starts[0]]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin."""
    words, starts = split_words(texts)
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()), np.uint64)
    return known[words.indices.to_numpy()], starts


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``size`` word hashes, modulo 2**64.

    The rolling sum is taken from prefix sums: the base is odd, so it has an
    inverse and the power at which a window starts can be divided out.
    """
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64)
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    back = np.full(n - size + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[size:] - sums[: n - size + 1]) * back)


def windows_within(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - before[owner] + starts[:-1][owner], owner
