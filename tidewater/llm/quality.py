"""Reject junk documents: fixed rules first, then isolation forests.

The rules count words, symbols, repeated lines, repeated passages and words
said twice in a row of each text.  For the share of each, an isolation forest finds documents that random
splits part from the rest early.  The score above which each forest rejects a
document is set from labelled rows, since not every rare trait is a fault: a
good text may repeat a line, but hardly one word in ten is a symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import text_slices, window_hashes, windows_within, word_hashes

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SLICE_BYTES = 1 << 20
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes"]
COUNTS = ", ".join(f"{name} long" for name in STATISTICS)


def repeated_words(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows that the text holds twice or more."""
    at, owner = windows_within(starts, WINDOW)
    if not len(at):
        return np.zeros(len(starts) - 1, np.int64)
    # The text's number joins the hash, so that only windows of one text are equal.
    keys = window_hashes(hashes, WINDOW)[at] + owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    ordered = np.argsort(keys)
    same = keys[ordered][1:] == keys[ordered][:-1]
    twice = np.zeros(len(at), bool)
    twice[ordered[1:][same]] = twice[ordered[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, at[twice], 1)
    np.add.at(edges, at[twice] + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
    return covered[starts[1:]] - covered[starts[:-1]]


def echoes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the words that equal the word before."""
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = hashes[1:] == hashes[:-1]
    same[starts] = False
    before = np.concatenate([[0], np.cumsum(same)])
    return before[starts[1:]] - before[starts[:-1]]


def _count(texts: pa.Array) -> np.ndarray:
    """The statistics of each text, a row for each statistic."""
    hashes, starts = word_hashes(texts)
    rows = []
    for text in texts.cast(pa.binary()).to_pylist():
        text = text or b""
        lines = [line for line in text.split(b"\n") if line.strip()]
        chars = len(text.translate(None, SPACE + CONTINUATION))
        rows.append((chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines))))
    counts = np.array(rows, np.int64).reshape(-1, 4).T
    return np.vstack([np.diff(starts), *counts, repeated_words(hashes, starts), echoes(hashes, starts)])


def rule_statistics(texts: pa.Array) -> pd.DataFrame:
    """Counts that the quality rules use, one row per text; a null text has none of anything.

    Words and their hashes take many times the room of the text, so only a
    short slice of the texts is split into words at a time.
    """
    slices = text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", SLICE_BYTES)
    found = [np.empty((len(STATISTICS), 0), np.int64), *[_count(part["text"]) for part in slices]]
    return pd.DataFrame(dict(zip(STATISTICS, np.hstack(found))))


def _shares(pdf: pd.DataFrame) -> np.ndarray:
    part = lambda a, b: (pdf[a] / np.maximum(pdf[b], 1)).to_numpy(float)
    return np.column_stack([part("n_symbols", "word_chars"), part("n_dup_lines", "n_lines"), part("n_repeat_words", "n_words"), part("n_echoes", "n_words")])


def _expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of n points."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, 0.0)


class IsolationForest:
    """Random trees over small subsamples; a short mean path marks an anomaly."""

    def __init__(self, points: np.ndarray, trees: int = 100, subsample: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.subsample = min(subsample, len(points))
        self.depth = int(np.ceil(np.log2(max(self.subsample, 2))))
        self.trees = [self._grow(points[rng.choice(len(points), self.subsample, replace=False)], 0, rng) for _ in range(trees)]

    def _grow(self, points: np.ndarray, depth: int, rng: np.random.Generator):
        low, high = points.min(0), points.max(0)
        varied = np.flatnonzero(high > low)
        if depth >= self.depth or not len(varied):
            return depth + float(_expected_path(len(points)))
        column = rng.choice(varied)
        cut = rng.uniform(low[column], high[column])
        left = points[:, column] <= cut
        return column, cut, self._grow(points[left], depth + 1, rng), self._grow(points[~left], depth + 1, rng)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Between 0 and 1; near 1 for points that are parted at once."""
        kinds, back = np.unique(points, axis=0, return_inverse=True)
        total = np.zeros(len(kinds))
        for tree in self.trees:
            todo = [(tree, np.arange(len(kinds)))]
            while todo:
                node, rows = todo.pop()
                if isinstance(node, float):
                    total[rows] += node
                elif len(rows):
                    column, cut, left, right = node
                    goes = kinds[rows, column] <= cut
                    todo += [(left, rows[goes]), (right, rows[~goes])]
        return 2 ** (-total / len(self.trees) / max(float(_expected_path(self.subsample)), 1e-9))[back.ravel()]


def calibrate(scores: np.ndarray, good: np.ndarray, cost: float) -> float:
    """The score from which rejecting pays, when losing a share of the good rows costs ``cost`` times that of the bad."""
    best, best_gain = np.inf, 0.0
    for cut in np.unique(scores):
        gain = np.mean(scores[~good] >= cut) - cost * np.mean(scores[good] >= cut)
        if gain > best_gain:
            best, best_gain = float(cut), gain
    return best


class Judge:
    """Verdicts from the fixed rules and, where it has any, from isolation forests with their limits."""

    def __init__(self, sample: pd.DataFrame, cost: float):
        sample = sample[~self.failed(sample)]
        good = (sample["quality"] == 1).to_numpy()
        self.forests: list[IsolationForest] = []
        if not good.all() and good.any():
            shares = _shares(sample)
            self.forests = [IsolationForest(shares[:, [k]]) for k in range(shares.shape[1])]
            self.limits = np.array([calibrate(f.score(shares[:, [k]]), good, cost) for k, f in enumerate(self.forests)])

    @staticmethod
    def failed(counts: pd.DataFrame) -> pd.Series:
        return (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] * 100 > counts["n_words"] * MAX_REPEATED_PERCENT)

    def verdicts(self, texts: pa.Array) -> pd.DataFrame:
        counts = rule_statistics(texts)
        failed = self.failed(counts)
        if not self.forests:
            return counts.assign(base_failed=failed, anomaly=np.nan, kept=~failed)
        shares = _shares(counts)
        scores = np.column_stack([f.score(shares[:, [k]]) for k, f in enumerate(self.forests)])
        return counts.assign(base_failed=failed, anomaly=scores.max(1), kept=~failed & (scores < self.limits).all(1))


def _by_document(docs: DataFrame, measure: Callable[[pa.Array], pd.DataFrame], columns: str) -> DataFrame:
    """doc_id and what ``measure`` tells of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(found[c], from_pandas=True) for c in found]], names=["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {columns}")


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, cost: float = 20) -> Judge:
    """Fit the forests and their thresholds.

    ``labels`` holds doc_id and quality (1 good, 0 bad).  At most about
    ``sample_rows`` labelled documents are used, chosen by a hash of their id;
    their ids are broadcast.  Without labelled rows of both kinds, only the
    rules decide.
    """
    graded = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").cast("long"), "quality").distinct()
    share = min(1.0, sample_rows / max(graded.count(), 1))
    chosen = graded.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sampled = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    counts = _by_document(sampled, rule_statistics, COUNTS)
    return Judge(counts.join(chosen, "doc_id").orderBy("doc_id", *STATISTICS, "quality").toPandas(), cost)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics and verdict of each document.

    ``base_failed`` marks documents with fewer than 20 words or with over 30 %
    of their words in repeated passages; these are never kept.  A null or
    empty text has no words and fails.  Rows that share a doc_id are judged
    one by one.
    """
    return _by_document(docs, train(docs, labels).verdicts, f"{COUNTS}, base_failed boolean, anomaly double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, filtered where they are read, without a join."""
    judged = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, at = pa.array(judged.verdicts(batch["text"])["kept"]), 0
            for part in text_slices(batch, "text", SLICE_BYTES):
                yield part.filter(kept.slice(at, len(part)))
                at += len(part)

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document, so that junk can be left out of training."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
