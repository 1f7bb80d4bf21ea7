"""Pack training examples into sequences under several limits at once.

A sequence holds at most so many tokens, so many segments and so many tokens
that the loss counts.  Examples are placed by the dot-product heuristic of
vector bin packing: of those that fit, the one goes next whose demands best
match the room that is left in each respect.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.packing import word_tokenizer
from tidewater.llm.shared import SLICE_BYTES, stash

PLACES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, learned long, sequence_id long, offset long"
Piece = tuple[int, int, int]  # example, first token, number of tokens


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    learned: int = 2048


def binary_parts(held: list[Piece]) -> Iterator[list[Piece]]:
    """Cut the pieces of a sequence that isn't full into sequences of a power of two each, which need no padding."""
    total, held = sum(length for _, _, length in held), held[::-1]
    while total:
        room, part = 1 << total.bit_length() - 1, []
        total -= room
        while room:
            example, begin, length = held.pop()
            taken = min(length, room)
            part.append((example, begin, taken))
            room -= taken
            if taken < length:
                held.append((example, begin + taken, length - taken))
        yield part


def place(starts: np.ndarray, learned: np.ndarray, limits: Limits) -> Iterator[list[Piece]]:
    """Sequences of pieces of the examples whose tokens begin at ``starts``.

    ``learned`` counts the tokens before each place that the loss counts.  An
    example is cut where it is longer than a sequence, or where nothing fits
    the room that is left.
    """
    counts = -(-np.diff(starts) // limits.tokens)
    example = np.repeat(np.arange(len(counts)), counts)
    begin = starts[:-1][example] + (np.arange(len(example)) - np.repeat(np.cumsum(counts) - counts, counts)) * limits.tokens
    size = np.minimum(limits.tokens, starts[1:][example] - begin)
    loss = learned[begin + size] - learned[begin]
    # Each demand weighs as much as the examples ask for of it on average.
    weights = [x.mean() / most**2 if len(x) else 0.0 for x, most in ((size / limits.tokens, limits.tokens), (loss / limits.learned, limits.learned))]
    left, held = len(example), []
    tokens, segments, allowed = limits.tokens, limits.segments, limits.learned
    while left:
        # One more segment costs the same for every example, so it never decides between two.
        match = size * (weights[0] * tokens) + loss * (weights[1] * allowed)
        fits = (size > 0) & (size <= tokens) & (loss <= allowed)
        if fits.any():
            i = int(np.argmax(np.where(fits, match, -1.0)))
            taken = int(size[i])
        else:
            i = int(np.argmax(np.where(size > 0, match, -1.0)))
            most = int(np.searchsorted(learned, learned[begin[i]] + allowed, "right")) - 1
            taken = min(tokens, int(size[i]), most - int(begin[i]))
        if taken:
            held.append((int(example[i]), int(begin[i]), taken))
            begin[i], size[i] = begin[i] + taken, size[i] - taken
            cost = int(learned[begin[i]] - learned[begin[i] - taken])
            loss[i] -= cost
            left -= int(size[i] == 0)
            tokens, segments, allowed = tokens - taken, segments - 1, allowed - cost
        if not taken or not tokens or not segments:
            yield from [held] if not tokens else binary_parts(held)
            held, tokens, segments, allowed = [], limits.tokens, limits.segments, limits.learned
    yield from binary_parts(held)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The examples of a batch in slices of bounded text."""
    texts, ends = batch["parts"].flatten().field("text"), batch["parts"].offsets.to_numpy()
    sizes = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    group = sizes[ends[1:] - ends[0]] // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    yield from (batch.slice(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:]) if hi > lo)


def _pack(batches: Iterator[pa.RecordBatch], path: str, limits: Limits, with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokenizer, sequence = word_tokenizer(path), TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows in _slices(batch):
            parts, ends = rows["parts"].flatten(), rows["parts"].offsets.to_numpy()
            ids, inner = tokenizer.encode(parts.field("text"))
            starts = inner[ends - ends[0]]
            flags = pc.fill_null(parts.field("learned"), False).to_numpy(zero_copy_only=False)
            learned = np.concatenate([[0], np.cumsum(np.repeat(flags, np.diff(inner)))])
            found = [(*piece, sequence + k) for k, held in enumerate(place(starts, learned, limits)) for piece in held]
            if not found:
                continue
            example, begin, length, number = np.array(found, np.int64).T
            sequence = int(number[-1]) + 1
            before = np.cumsum(length) - length
            first = np.flatnonzero(np.diff(number, prepend=-1))
            offset = before - np.repeat(before[first], np.diff(np.append(first, len(number))))
            data = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(data[a:b]) for a, b in zip((begin * 4).tolist(), ((begin + length) * 4).tolist())]
            columns = [begin - starts[example], length, np.array(crc, np.int64), np.diff(starts)[example], learned[begin + length] - learned[begin], number, offset]
            columns = [rows["doc_id"].take(pa.array(example)), *map(pa.array, columns)]
            names = [c.split()[0] for c in PLACES.split(", ")]
            if with_ids:
                tokens = ids[np.repeat(begin - before, length) + np.arange(int(length.sum()))].astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(before, length.sum()).astype(np.int32)), pa.array(tokens)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)


def pack_examples(examples: DataFrame, tokenizer_path: str, limits: Limits = Limits(), with_ids: bool = False) -> DataFrame:
    """Places of all examples' tokens in sequences within ``limits``.

    ``examples`` has doc_id and parts, an array of (text, learned): the turns
    of a conversation or one whole document.  Each part becomes its tokens and
    an end mark; the loss counts those of parts with ``learned``.

    Returns doc_id, start (tokens of the example before the piece), length,
    ids_crc32, doc_tokens (all of the example), learned, sequence_id and
    offset, and with ``with_ids`` the piece's token ids.  Tasks pack what they
    read, without a shuffle.  Sequences are full or as long as a power of two.

    A null or empty text is the end mark alone, and an example without parts
    has no piece.  Rows with null or repeated doc_ids are packed one by one.
    """
    wanted = F.transform("parts", lambda p: F.struct(p["text"].alias("text"), p["learned"].alias("learned")))
    rows = examples.select(F.col("doc_id").cast("long"), F.coalesce(wanted, F.array().cast("array<struct<text: string, learned: boolean>>")).alias("parts"))
    schema = PLACES + ", ids array<int>" * with_ids
    return stash(rows.mapInArrow(partial(_pack, path=tokenizer_path, limits=limits, with_ids=with_ids), schema), "examples")


def packed_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each one text to be learned whole, packed into sequences of up to 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    parts = F.array(F.struct("text", F.lit(True).alias("learned")))
    return pack_examples(docs.select("doc_id", parts.alias("parts")), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
