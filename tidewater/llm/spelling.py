"""Group the spelling variants of words in a corpus.

A misspelling is one inserted, deleted or replaced letter away from its word,
so their letter counts differ by at most one letter too many and one too few.
Words are arranged in a trie by how often they hold each letter in turn.  A
depth-first search walks pairs of nodes and spends a budget of one surplus
and one deficit; words at the leaves it reaches are compared letter by letter.

The upper levels of the trie are spread over tasks: a word visits every
bucket that its budget reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import stash, text_slices

BETWEEN_WORDS = "[^a-zÀ-ÿ]+"
# Letters by how well their counts tell words apart; the others share a few groups.
LETTERS = "eaionrtslcudpmhgbfvywkxzjq"
GROUPS = len(LETTERS) + 6
GROUP_OF = np.array([LETTERS.index(c) if (c := chr(i)) in LETTERS else len(LETTERS) + i % 6 for i in range(256)])
MOST = 63
WIDTH = 32
BUCKET_WORDS = 20_000
PAIRS = 1 << 18


def _count_words(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(part["text"], "")), BETWEEN_WORDS).flatten().value_counts()
            words = words.filter(pc.greater_equal(pc.utf8_length(words.field("values")), shortest))
            yield pa.RecordBatch.from_arrays([words.field("values"), words.field("counts")], names=["word", "n"])


def count_words(docs: DataFrame, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """(word, n) of all runs of Latin letters with ``shortest`` letters that occur ``fewest`` times; A-Z are folded."""
    counted = docs.select("text").mapInArrow(partial(_count_words, shortest=shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def letter_counts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each word holds the letters of each group, all words' letters as bytes, and where each word begins."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    cells = np.repeat(np.arange(len(sizes)), sizes) * GROUPS + GROUP_OF[letters]
    counts = np.bincount(cells, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    return np.minimum(counts, MOST).astype(np.int64), letters, np.concatenate([[0], np.cumsum(sizes)])


def _keys(counts: np.ndarray) -> np.ndarray:
    return counts @ (1 << 6 * np.arange(counts.shape[1], dtype=np.int64))


def _bucket_sizes(batches: Iterator[pa.RecordBatch], depths: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = letter_counts(batch["word"])[0]
        for depth in depths:
            keys, sizes = np.unique(_keys(counts[:, :depth]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), depth, np.int32)), pa.array(keys), pa.array(sizes)], names=["depth", "bucket", "n"])


def _visits(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """A row for each bucket of the trie's upper levels in which a word may have near words.

    Each pair is looked for from the word that has fewer of the first letter
    in which they differ.  ``spent`` is 0 in a word's own bucket, 1 where it
    has spent its surplus and 2 where it has spent its deficit too.
    """
    steps = [(0, 0, None)] + [(1 << 6 * i, 1, None) for i in range(depth)]
    steps += [((1 << 6 * i) - (1 << 6 * j), 2, j) for i in range(depth) for j in range(i + 1, depth)]
    for batch in batches:
        counts = letter_counts(batch["word"])[0][:, :depth]
        own = _keys(counts)
        for step, spent, taken_from in steps:
            rows = np.arange(len(own)) if taken_from is None else np.flatnonzero(counts[:, taken_from] > 0)
            part = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(own[rows] + step), pa.array(np.full(len(rows), spent, np.int32)), part["word"], part["n"]], names=["bucket", "spent", "word", "n"])


class Trie:
    """Words by their letter counts, one level for each group of letters."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        new = np.zeros(len(counts), bool)
        new[:1] = True
        first = np.flatnonzero(new)
        self.children, self.values = [], []
        for level in range(counts.shape[1]):
            new[1:] |= counts[1:, level] != counts[:-1, level]
            below = np.flatnonzero(new)
            # Where each node's children begin among those of the next level.
            self.children.append(np.append(np.searchsorted(below, first), len(below)))
            self.values.append(counts[below, level])
            first = below
        self.leaves = np.append(first, len(counts))


def _cross(first_x: np.ndarray, n_x: np.ndarray, first_y: np.ndarray, n_y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of the members of ranges x and y, and the pair of ranges each comes from."""
    total = n_x * n_y
    owner = np.repeat(np.arange(len(total)), total)
    place = np.arange(len(owner)) - (np.cumsum(total) - total)[owner]
    return first_x[owner] + place // n_y[owner], first_y[owner] + place % n_y[owner], owner


def search(seekers: Trie, held: Trie, x: np.ndarray, spent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of leaves within the budget, in batches, and what of the budget each spent.

    The search begins at the nodes ``x`` of the seekers' second level.
    """
    todo = [(0, x, np.zeros(len(x), np.int64), spent)]
    while todo:
        level, x, y, spent = todo.pop()
        if len(x) > PAIRS:
            todo += [(level, x[half], y[half], spent[half]) for half in (slice(None, len(x) // 2), slice(len(x) // 2, None))]
        elif level == len(held.children):
            yield x, y, spent
        elif len(x):
            below_x, below_y = seekers.children[level + 1], held.children[level]
            x, y, pair = _cross(below_x[x], below_x[x + 1] - below_x[x], below_y[y], below_y[y + 1] - below_y[y])
            more, spent = held.values[level][y] - seekers.values[level + 1][x], spent[pair]
            # A surplus comes before a deficit, so that each pair is found from one side.
            some = np.flatnonzero((more == 0) | ((more == 1) & (spent == 0)) | ((more == -1) & (spent == 1)))
            todo.append((level + 1, x[some], y[some], spent[some] + np.abs(more[some])))


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word of the other."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)[: len(a)]
    differ = np.flatnonzero(x != y)
    at = int(differ[0]) if len(differ) else len(a)
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _one_other(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``one_edit`` for rows of letters of equal length, padded with zeros."""
    return np.count_nonzero(x != y, axis=1) == 1


def _one_more(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``one_edit`` for rows of letters, padded with zeros, where y is longer by one."""
    at = (x != y).argmax(1)
    return ~((x[:, :-1] != y[:, 1:]) & (np.arange(x.shape[1] - 1) >= at[:, None])).any(1)


def _near_words(table: pa.Table, depth: int) -> pa.Table:
    """Pairs of near words in a bucket, each with the counts of both."""
    table = table.combine_chunks()
    words, n, spent = table["word"].combine_chunks(), table["n"].to_numpy(), table["spent"].to_numpy()
    counts, letters, starts = letter_counts(words)
    sizes, mixed = np.diff(starts), counts[:, len(LETTERS) :].sum(1)
    padded = np.zeros((len(sizes), WIDTH + 2), np.uint8)
    column = np.arange(len(letters)) - np.repeat(starts[:-1], sizes)
    fits = column < WIDTH
    padded[np.repeat(np.arange(len(sizes)), sizes)[fits], column[fits]] = letters[fits]
    own = np.flatnonzero(spent == 0)
    held, seekers = Trie(counts[own, depth:]), Trie(np.column_stack([spent, counts[:, depth:]]))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for leaf_x, leaf_y, after in search(seekers, held, np.arange(len(seekers.values[0])), seekers.values[0]) if len(own) else ():
        first = seekers.leaves[leaf_x]
        each, _, pair = _cross(first, seekers.leaves[leaf_x + 1] - first, leaf_y, np.ones(len(leaf_y), np.int64))
        first, n_held = held.leaves[leaf_y[pair]], np.diff(held.leaves)[leaf_y[pair]]
        cuts = np.searchsorted(np.cumsum(n_held), np.arange(0, int(n_held.sum()) + PAIRS, PAIRS))
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            x, y, at = _cross(each[lo:hi], np.ones(hi - lo, np.int64), first[lo:hi], n_held[lo:hi])
            x, y, at = seekers.order[x], own[held.order[y]], after[pair[lo:hi][at]]
            # Of equal counts, only letters that share a group can have taken each other's place.
            some = (at > 0) | ((x < y) & (mixed[x] > 0))
            x, y, longer = x[some], y[some], at[some] == 1
            short = np.maximum(sizes[x], sizes[y]) <= WIDTH
            near = np.zeros(len(x), bool)
            for rows, verify in ((short & longer, _one_more), (short & ~longer, _one_other)):
                near[rows] = verify(padded[x[rows]], padded[y[rows]])
            for k in np.flatnonzero(~short).tolist():
                near[k] = one_edit(*(letters[starts[i] : starts[i + 1]].tobytes() for i in (x[k], y[k])))
            found.append((x[near], y[near]))
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
    return pa.table({"a": words.take(pa.array(a)), "n_a": n[a], "b": words.take(pa.array(b)), "n_b": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, n_a, b, n_b) of distinct words (word, n) that one edit turns into each other, each pair once.

    Words are of Latin letters, as ``count_words`` finds them.  The upper
    levels that spread the trie go as deep as it takes for a bucket to own at
    most 20,000 words; only words with nearly the same letters stay together.
    """
    depths = [2, 4, 6, 8, 10]
    sizes = words.select("word").mapInArrow(partial(_bucket_sizes, depths=depths), "depth int, bucket long, n long")
    largest = sizes.groupBy("depth", "bucket").agg(F.sum("n").alias("n")).groupBy("depth").agg(F.max("n").alias("n"))
    depth = min((r["depth"] for r in largest.collect() if r["n"] <= BUCKET_WORDS), default=depths[-1])

    def near(bucket: pa.Table) -> pa.Table:
        return _near_words(bucket, depth)

    visits = words.select("word", "n").mapInArrow(partial(_visits, depth=depth), "bucket long, spent int, word string, n long")
    return visits.groupBy("bucket").applyInArrow(near, "a string, n_a long, b string, n_b long")


def group_variants(docs: DataFrame, times: int = 5) -> DataFrame:
    """The frequent words of all texts, each with the more frequent word that it is a variant of.

    Returns word, form, root, n, n_near and form_n.  ``n_near`` counts the
    words one edit away.  ``form`` is the most frequent of these, the first in
    code-point order of equals, if it is at least ``times`` as frequent; else
    it is null.  ``root`` is where the forms lead to.  Null and empty texts
    have no words.
    """
    words = stash(count_words(docs), "words")
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("near")).alias("other")), F.struct(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("n"), F.col("a").alias("near")).alias("other"))))
    near = near_words(words).select(both.alias("x")).groupBy("x.word").agg(F.count("*").alias("n_near"), F.min("x.other").alias("most"))
    is_form = -F.col("most.n") >= F.lit(times) * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("most.near")).alias("form"), F.when(is_form, -F.col("most.n")).alias("form_n")
    )
    formed = stash(formed, "forms")
    # Each form is so much more frequent that chains are short; every turn doubles how far a root looks.
    longest = math.log(max(words.agg(F.max("n")).first()[0] or 1, 1), times)
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stash(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
