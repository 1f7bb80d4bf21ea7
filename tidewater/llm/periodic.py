"""Find and shorten stretches of text that repeat the same words over and over.

A run is a maximal stretch of words with a smallest period that it holds at
least four times.  Short periods show in a direct comparison of the text with
itself, moved by each lag.  For longer ones, window hashes are sampled by
their minima: inside a run the minima repeat at the distance of the period,
so pairs of equal minima that are next to each other give the places to
extend.  Each scale of windows covers periods up to its length and over half
of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import split_words, text_slices, window_hashes

LAGS = 8
TIMES = 4
SHORTEST = 6
NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)
RUNS = "array<struct<start: long, period: long, length: long>>"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())]))


def enough(period: int) -> int:
    """Fewest words of a run with this period."""
    return max(SHORTEST, TIMES * period)


def lag_runs(words: np.ndarray, lag: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, lag) of all stretches that keep the period ``lag`` for long enough."""
    breaks = np.concatenate([[-1], np.flatnonzero(words[lag:] != words[:-lag]), [len(words) - lag]])
    long = np.flatnonzero(np.diff(breaks) - 1 >= enough(lag) - lag)
    yield from ((int(breaks[k]) + 1, int(breaks[k + 1]) + lag, lag) for k in long)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row, from minima of blocks' ends and beginnings."""
    padded = np.full(-(-len(values) // width) * width, NOTHING, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    begins = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(ends[: len(values) - width + 1], begins[width - 1 : len(values)])


def sampled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest hash of any ``width`` places in a row."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    edge = np.full(width - 1, NOTHING, np.uint64)
    greatest = ~window_minima(np.concatenate([edge, ~window_minima(hashes, width), edge]), width)
    return np.flatnonzero(hashes == greatest)


def extend(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` that keeps the period ``lag``."""
    start, end, step = at, at + lag, lag
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        start = low + int(differ[-1]) + 1 if len(differ) else low
        if len(differ):
            break
        step *= 2
    step = lag
    while end < len(words):
        high = min(len(words), end + step)
        differ = np.flatnonzero(words[end:high] != words[end - lag : high - lag])
        end = end + int(differ[0]) if len(differ) else high
        if len(differ):
            break
        step *= 2
    return start, end


def seeded_runs(words: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of all runs with a period up to ``size`` and over half of it.

    A window of ``size`` words inside a run recurs after one period and not
    before.  Among as many places as half a window holds, a minimum and its
    copy one period later are both sampled.
    """
    hashes = window_hashes(words.astype(np.uint64), size)
    places = sampled(hashes, size // 2)
    order = places[np.argsort(hashes[places], kind="stable")]
    lags = np.diff(order)
    near = (hashes[order[1:]] == hashes[order[:-1]]) & (lags <= size) & (2 * lags > size)
    begins, lags = order[:-1][near], lags[near]
    covered: dict[int, int] = {}
    for k in np.lexsort((begins, lags)).tolist():
        at, lag = int(begins[k]), int(lags[k])
        # Two runs of one period share fewer words than the period has.
        if at + lag > covered.get(lag, 0):
            start, end = extend(words, at, lag)
            covered[lag] = end
            if end - start >= enough(lag):
                yield start, end, lag


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in numbered words, by start and period.

    ``sizes`` are the lengths of the texts that ``words`` joins; no run may
    cross from one into the next.
    """
    found = [run for lag in range(1, LAGS + 1) if len(words) > lag for run in lag_runs(words, lag)]
    size, place = 2 * LAGS, np.arange(len(words))
    while True:
        # Only texts that can hold a run of the scale's periods go on.
        long = sizes >= enough(size // 2 + 1)
        words, place, sizes = words[np.repeat(long, sizes)], place[np.repeat(long, sizes)], sizes[long]
        if not len(sizes):
            break
        found += [(int(place[start]), int(place[start]) + end - start, lag) for start, end, lag in seeded_runs(words, size)]
        size *= 2
    # A stretch also keeps every multiple of its period.
    least: dict[tuple[int, int], int] = {}
    for start, end, lag in found:
        least[start, end] = min(lag, least.get((start, end), lag))
    rows = [(start, end, lag) for (start, end), lag in least.items()]
    return np.array(sorted(rows, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, starts = split_words(part["text"])
            # A mark of its own after each text keeps runs from crossing into the next.
            total, texts = len(words), len(part)
            codes = np.insert(words.indices.to_numpy().astype(np.int64), starts[1:], -1 - np.arange(texts))
            runs = find_runs(codes, np.diff(starts) + 1)
            owner = np.searchsorted(starts[1:] + np.arange(texts), runs[:, 0], "right")
            begin, end, period = runs[:, 0] - owner, runs[:, 1] - owner, runs[:, 2]
            edges = np.zeros(total + 1, np.int64)
            np.add.at(edges, begin + period, 1)
            np.add.at(edges, end, -1)
            kept = np.cumsum(edges[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(kept)])[starts]
            held = words.dictionary.take(words.indices.filter(pa.array(kept)))
            texts_left = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), held), " ")
            spans = pa.StructArray.from_arrays([pa.array(x) for x in (begin - starts[owner], period, end - begin)], ["start", "period", "length"])
            found = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(starts)), found, texts_left], names=["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Documents with every run of repeated words cut to its first period.

    A run is a stretch of consecutive words with a smallest period that it
    holds at least four times, six words or more, and that no neighbouring
    word extends.  Returns doc_id, n_words, runs (start, period and length in
    words, by start and period) and text: the words left, joined by one space.

    Words that several runs hold go if any run drops them.  A null or empty
    text has no runs and an empty text left.  Each row is worked on by itself,
    also where a doc_id is null or repeats.  No rows are shuffled.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapse, f"doc_id long, n_words long, runs {RUNS}, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the one repeated most often and digests of the runs and the text left."""
    more_often = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more_often(b, a) > 0, b).otherwise(a))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    found = collapse_runs(docs).select("*", best.alias("best"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
