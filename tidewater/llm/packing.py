"""Pack tokenized documents into as few fixed-length sequences as possible.

Partitions pack their pieces by best fit, longest first, and compare the
number of sequences with a lower bound from dual feasible functions.  What a
partition can't pack to the bound is exchanged with others and packed again,
as long as that saves sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import split_words, stash, text_slices

LENGTH = 4096
END = 1
TABLE_BYTES = 16 << 20
SLICE_BYTES = 1 << 20
ENCODED_AT_ONCE = 10_000
PIECES_PER_TASK = 100_000
SETTLED, OPEN, EMPTIER = 0, 1, 2
# Left out: marks that end the names of special tokens, such as | and >, and U+0130, whose lower case ends in a combining dot.
LETTER_AND_MARK = r"""([a-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}])([.,;:!?)"'*#$%&])"""


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, one span after the other."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    For a tokenizer that folds case, never joins characters across white space,
    or letters with punctuation, and hands words of a to z to its model as they
    are.  A word is encoded when it is first met, and again only if it was
    forgotten.  The table of known words is a few arrays in order of the words'
    hashes, about 40 bytes a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.turn = 0
        self.hashes, self.tokens = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.counts, self.starts, self.used = (np.empty(0, np.int32) for _ in range(3))

    @property
    def held_bytes(self) -> int:
        return sum(x.nbytes for x in (self.hashes, self.counts, self.starts, self.used, self.tokens))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word.  Normalizing and splitting take most of the time, and plain letters need neither."""
        plain, model = [w.isascii() and w.isalpha() for w in words], self.tokenizer.model
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [[t.id for t in model.tokenize(w)] if p else next(others).ids for w, p in zip(words, plain)]

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        """Add words that the table doesn't hold yet, in order of their hashes."""
        counts, tokens = [], [self.tokens]
        for at in range(0, len(words), ENCODED_AT_ONCE):
            ids = self._encode_words(words[at : at + ENCODED_AT_ONCE])
            counts.append(np.fromiter(map(len, ids), np.int32, len(ids)))
            tokens.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(counts[-1].sum())))
        counts, at = np.concatenate(counts), np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.tokens) + np.cumsum(counts) - counts)
        self.counts, self.used = np.insert(self.counts, at, counts), np.insert(self.used, at, self.turn)
        self.hashes, self.tokens = np.insert(self.hashes, at, hashes), np.concatenate(tokens)

    def _forget(self) -> None:
        """Drop the half of the words that were not met for longest; common ones stay."""
        kept = np.sort(np.argsort(-self.used, kind="stable")[: len(self.used) // 2])
        self.tokens = self.tokens[spans(self.starts[kept], self.counts[kept])]
        self.hashes, self.counts, self.used = self.hashes[kept], self.counts[kept], self.used[kept]
        self.starts = (np.cumsum(self.counts) - self.counts).astype(np.int32)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the table holds each of these distinct words."""
        words = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.searchsorted(self.hashes, hashes) == np.searchsorted(self.hashes, hashes, "right")
        if new.any():
            self._learn(words[order[new]].tolist(), hashes[new])
        places = np.empty(len(words), np.int64)
        places[order] = np.searchsorted(self.hashes, hashes)
        self.used[places] = self.turn
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, an end mark after each, and where each text's begin."""
        self.turn += 1
        while self.held_bytes > TABLE_BYTES:
            self._forget()
        # Letters and a mark after them never share a token, and case doesn't count.
        words, starts = split_words(pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), LETTER_AND_MARK, r"\1 \2"))
        code = self._places(words.dictionary)[words.indices.to_numpy()]
        counts = self.counts[code]
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[starts]
        return np.insert(self.tokens[spans(self.starts[code], counts)], ends[1:], END), ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def _cut(batches: Iterator[pa.RecordBatch], path: str, length: int) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(path)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            ids, starts = tokenizer.encode(part["text"])
            sizes = np.diff(starts)
            counts = -(-sizes // length)
            owner = np.repeat(np.arange(len(part)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = piece * length
            size = np.minimum(sizes[owner] - begin, length)
            data, at = memoryview(ids.astype("<u4").tobytes()), (starts[:-1][owner] + begin) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + size * 4).tolist())]
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(begin), pa.array(size), pa.array(crc, pa.int64())], names=names)


def lower_bound(sizes: np.ndarray, length: int) -> int:
    """Fewest sequences that the pieces can fill, from dual feasible functions.

    For each k up to half the length, a piece over length - k counts as a
    full sequence, one under k as nothing and others by their size; no packing
    can put more than one in a sequence.
    """
    histogram = np.bincount(sizes, minlength=length + 1)
    words = histogram * np.arange(length + 1)
    k = np.arange(length // 2 + 1)
    total, count = np.cumsum(words), np.cumsum(histogram)
    below = np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    large = count[-1] - count[length - k]
    return int(np.max(large + -(-(total[length - k] - below) // length), initial=0))


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; pieces should come longest first."""
    room: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms, used = 0, 0  # bit r is set when a sequence has r tokens free
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        fit = open_rooms >> size
        if fit:
            free = size + (fit & -fit).bit_length() - 1
            chosen = room[free].pop()
            if not room[free]:
                open_rooms &= ~(1 << free)
        else:
            free, chosen, used = length, used, used + 1
        bins[i], offsets[i] = chosen, length - free
        if free > size:
            room[free - size].append(chosen)
            open_rooms |= 1 << (free - size)
    return bins, offsets


def _pack(batches: Iterator[pa.RecordBatch], length: int, turn: int, tasks: int) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if not held or not sum(map(len, held)):
        return
    table = pa.Table.from_batches(held).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
    sizes = table["length"].to_numpy()
    bins, offsets = best_fit(sizes, length)
    filled = np.bincount(bins, sizes).astype(np.int64)
    state = np.full(len(filled), SETTLED, np.int32)
    if tasks > 1:
        # Partitions at the bound may leave half a sequence empty between them all; others settle full sequences only.
        spare = length // (2 * tasks) if len(filled) <= lower_bound(sizes, length) else 0
        fullest = np.argsort(-filled, kind="stable")
        loose = fullest[np.cumsum(length - filled[fullest]) > spare]
        state[loose] = OPEN
        state[loose[len(loose) // 2 :]] = EMPTIER
    first = (turn << 56) + (TaskContext.get().partitionId() << 32)
    columns = {"sequence_id": first + bins, "offset": offsets, "state": state[bins]}
    table = table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
    for name, values in columns.items():
        table = table.append_column(name, pa.array(values))
    yield from table.to_batches()


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Places of all documents' tokens in sequences of ``length``.

    Returns doc_id, piece, start, length, ids_crc32 (of the piece's ids as
    little-endian 32-bit numbers), sequence_id and offset.  A document is its
    tokens and an end mark.  Only longer ones are cut, into full pieces and a
    rest.  A null or empty text is the end mark alone.  Each row is packed by
    itself, also where a doc_id is null or repeats.
    """
    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_cut, path=tokenizer_path, length=length), "doc_id long, piece int, start long, length long, ids_crc32 long")
    open_pieces = stash(cut, "pieces")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, state int"
    tasks, turn, packed = open_pieces.count() // PIECES_PER_TASK + 1, 0, None
    sequences = lambda rows: rows.where("offset = 0").count()
    while True:
        spread = open_pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn))) if tasks > 1 else open_pieces.coalesce(1)
        result = stash(spread.mapInArrow(partial(_pack, length=length, turn=turn, tasks=tasks), schema), "packed")
        handed_on, most = F.col("state") != SETTLED, tasks
        if turn and tasks > 1 and sequences(result) >= sequences(open_pieces):
            # The exchange saved nothing: the fuller half stays as it was before, and the emptier half is exchanged again.
            result, handed_on, most = open_pieces, F.col("state") == EMPTIER, tasks - 1
        settled = result.where(~handed_on).drop("state")
        packed = settled if packed is None else packed.unionByName(settled)
        if tasks == 1:
            return packed
        open_pieces = result.where(handed_on)
        tasks, turn = max(1, min(most, open_pieces.count() // PIECES_PER_TASK + 1)), turn + 1


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
