"""Tell the language of a text with a small byte convolutional network.

Filters of several widths slide over fixed-length windows of bytes; each
keeps its largest response, and a softmax over these gives the language.
The network is trained in numpy on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.llm.shared import quoted, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in windows of equal length, zeros at the end, and each window's text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


class ByteNetwork:
    """Convolution over bytes, max pooling and softmax."""

    def __init__(self, names: list[str], windows: np.ndarray, labels: np.ndarray, epochs: int = 12, seed: int = 5):
        self.names = names
        rng = np.random.default_rng(seed)
        # A-Z count as a-z; the 63 commonest bytes have filter weights of their own and the others share one.
        fold = np.arange(256)
        fold[65:91] += 32
        common = np.argsort(-np.bincount(fold[windows.ravel()], minlength=256), kind="stable")[:63]
        self.symbol = np.zeros(256, np.int64)
        self.symbol[common] = np.arange(1, 64)
        self.symbol = self.symbol[fold]
        self.kernels = [rng.normal(0, 0.3, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32)
        self.bias = np.zeros(len(names), np.float32)
        self._train(self.symbol[windows], labels, epochs, rng)
        self._tabulate()

    def _train(self, symbols: np.ndarray, labels: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
        weights = [*self.kernels, self.out, self.bias]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(symbols)), max(1, len(symbols) // 64)):
                x, features, peaks = symbols[rows], [], []
                for kernel in self.kernels:
                    span = WINDOW - len(kernel) + 1
                    response = sum(kernel[j][x[:, j : j + span]] for j in range(len(kernel)))
                    peaks.append(response.argmax(1))
                    features.append(np.maximum(response.max(1), 0))
                pooled = np.concatenate(features, 1)
                error = self._softmax(pooled @ self.out + self.bias)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (pooled > 0)
                slopes = [np.zeros_like(k) for k in self.kernels] + [pooled.T @ error, error.sum(0)]
                for k, peak in enumerate(peaks):
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(WIDTHS[k]):
                        seen = np.take_along_axis(x, peak + j, 1)
                        np.add.at(slopes[k][j], (seen, np.arange(FILTERS)[None, :]), part)
                step += 1
                for w, g, m, s in zip(weights, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def _tabulate(self) -> None:
        """Responses to each pair of symbols, so that a window takes two look-ups per byte."""
        two, three, four = self.kernels
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(64 * 64, FILTERS)
        third = np.broadcast_to(three[2][:, None, :], (64, 64, FILTERS)).reshape(64 * 64, FILTERS)
        self.near = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], 1)
        self.far = np.concatenate([np.zeros_like(third), third, pair(four[2], four[3])], 1)

    def probabilities(self, windows: np.ndarray, batch: int = 64) -> np.ndarray:
        """Of each language, per window."""
        found = [np.zeros((0, len(self.names)), np.float32)]
        for lo in range(0, len(windows), batch):
            x = self.symbol[windows[lo : lo + batch]]
            pairs = x[:, :-1] * 64 + x[:, 1:]
            response = self.near.take(pairs[:, :-2], 0)
            response += self.far.take(pairs[:, 2:], 0)
            found.append(self._softmax(np.maximum(response.max(1), 0) @ self.out + self.bias))
        return np.concatenate(found)


def _training_windows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """At most ``most`` windows of each text, evenly spread over it."""
    for batch in batches:
        windows, owner = byte_windows([t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()])
        chosen = [rows[np.linspace(0, len(rows) - 1, min(most, len(rows))).astype(int)] for rows in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1) if len(rows)]
        at = np.concatenate(chosen) if chosen else np.empty(0, int)
        yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(owner[at])), pa.array([windows[i].tobytes() for i in at], pa.binary())], names=["lang", "window"])


def train(labelled: DataFrame, docs_per_language: int = 400, windows_per_doc: int = 6) -> ByteNetwork | None:
    """Fit the network on rows of text and lang.

    It sees about ``docs_per_language`` different texts of each language, chosen
    by a hash, and ``windows_per_doc`` windows of each, so what the driver
    gathers doesn't grow with the corpus.  Null when nothing is labelled.
    """
    labelled = labelled.where(r"lang is not null and text rlike '\\p{L}'")
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("count"))
    share = F.lit(float(docs_per_language)) / F.col("count")
    chosen = labelled.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    sample = chosen.select("lang", "text").distinct().mapInArrow(lambda b: _training_windows(b, windows_per_doc), "lang string, window binary")
    rows = sorted((r["lang"], bytes(r["window"])) for r in sample.collect())
    if not rows:
        return None
    names = sorted({lang for lang, _ in rows})
    windows = np.frombuffer(b"".join(w for _, w in rows), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(names, windows, np.array([names.index(lang) for lang, _ in rows]))


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with lang_pred and score, from the mean over all windows of the whole text.

    A text that is null or has no letter, or any text without a network, gets
    ``und`` with score 0.  The text itself is left out, and columns of ``docs``
    named lang_pred or score are replaced.
    """
    own = [f for f in docs.schema if f.name.lower() not in ("text", "lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 4 << 20):
                texts = part["text"].cast(pa.binary()).to_pylist()
                lettered = part["lettered"].to_pylist()
                windows, owner = byte_windows([t if ok and network else b"" for t, ok in zip(texts, lettered)])
                names, scores = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if len(windows):
                    total = np.zeros((len(part), len(network.names)))
                    filled = np.count_nonzero(windows, 1)[:, None] + 1e-3
                    np.add.at(total, owner, network.probabilities(windows) * filled)
                    seen = np.unique(owner)
                    names[seen] = np.array(network.names, object)[total[seen].argmax(1)]
                    scores[seen] = total[seen].max(1) / total[seen].sum(1)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(own)], pa.array(names, pa.string()), pa.array(scores)], names=result.names)

    # Within the job, columns go by number, so that no name can clash.
    result = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(own)]).add("lang_pred", "string").add("score", "double")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*[F.col(quoted(f.name)).alias(f"c{i}") for i, f in enumerate(own)], "text", lettered.alias("lettered"))
    return rows.mapInArrow(predict, result).toDF(*[f.name for f in own], "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out of training to measure accuracy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "lang", "text")
    return identify(docs.drop("lang"), train(docs.where("not held_out").select("lang", "text")))
