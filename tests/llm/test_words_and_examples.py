"""Spelling variants, repeated runs and packed examples against plain calculations."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import instructions, packing, periodic, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [(None, None), (None, "a b"), (1, ""), (2, " \n "), (3, "x " * 50), (3, "x " * 50), (4, "no break naïveté " * 9)]


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def test_runs_of_all_periods(spark):
    rng, texts = random.Random(5), []
    for k in range(120):
        words = [rng.choice("abc") if k % 3 else f"w{rng.randrange(9000)}" for _ in range(rng.randrange(1, 90))]
        for _ in range(rng.randrange(4)):
            unit = [rng.choice("abcdefg") for _ in range(rng.choice([1, 2, 7, 8, 9, 15, 16, 17, 31, 33, 64, 90]))]
            words += (unit * 7)[: rng.randrange(3 * len(unit), 7 * len(unit))] + words[: rng.randrange(5)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    for r in periodic.collapse_runs(docs).collect():
        words = texts[r["doc_id"]].split(" ")
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert r["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(*row, "r") for row in ODD], "doc_id long, text string, runs string")
    found = sorted(((r["doc_id"] or 0, r["n_words"], len(r["runs"]), r["text"]) for r in periodic.collapse_runs(docs).collect()))
    assert found == [(0, 0, 0, ""), (0, 2, 0, "a b"), (1, 0, 0, ""), (2, 0, 0, ""), (3, 50, 1, "x"), (3, 50, 1, "x"), (4, 18, 1, "no break naïveté")]
    assert periodic.run_digests(docs.limit(0)).count() == 0
    words = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(docs).collect()}
    assert words == {"naïveté": (None, "naïveté", 9, 0, None)}
    assert spelling.group_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_words", [20_000, 50])
def test_variants_of_words(spark, monkeypatch, bucket_words):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket_words)
    rng, counts = random.Random(3), Counter()
    for _ in range(150):
        word = "".join(rng.choice("abeïnrst") for _ in range(rng.choice([6, 7, 9, 31, 32, 33, 80])))
        counts[word] += rng.choice([5, 40, 300])
        for _ in range(4):
            at = rng.randrange(len(word))
            counts[word[:at] + rng.choice(["", word[at] + "é", "ö"]) + word[at + 1 :]] += rng.randrange(1, 30)
    docs = spark.createDataFrame([(word.replace("a", "A") + " ") * n for word, n in counts.items()], "string").toDF("text")
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        return any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b))) if len(b) - len(a) < 2 and a != b else False

    close = defaultdict(set)
    for a in counts:
        close[a] = {b for b in counts if abs(len(a) - len(b)) < 2 and near(a, b)}
    form = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in close.items() if bs}
    form = {a: b for a, b in form.items() if counts[b] >= 5 * counts[a]}
    for r in spelling.group_variants(docs).collect():
        root = r["word"]
        while root in form:
            root = form[root]
        n = counts.pop(r["word"])
        assert (r["n"], r["n_near"], r["form"], r["root"]) == (n, len(close[r["word"]]), form.get(r["word"]), root)
    assert not counts


def test_conversations_within_all_limits(spark):
    from tokenizers import Tokenizer

    # The turns are made up for the test.
    rng = random.Random(1)
    talk = lambda: [(" ".join(rng.choice(["why", "the", "sea", "is", "blue"]) for _ in range(rng.randrange(60))), turn % 2 == 1) for turn in range(rng.randrange(1, 7))]
    examples = [(i, talk()) for i in range(150)] + [(200, []), (201, None), (202, [(None, None)]), (None, [("a b", True)]), (203, [("long " * 900, True)])]
    limits = instructions.Limits(tokens=256, segments=4, learned=100)
    docs = spark.createDataFrame(examples, "doc_id long, parts array<struct<text: string, learned: boolean>>").coalesce(1)
    rows = instructions.pack_examples(docs, TOKENIZER, limits, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and len(r["ids"]) == r["length"]
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for doc_id, parts in examples:
        ids = [i for text, _ in parts or [] for i in encode(text)]
        held = sorted(pieces.pop(doc_id, []), key=lambda r: r["start"])
        assert [i for r in held for i in r["ids"]] == ids
        assert all(r["doc_tokens"] == len(ids) for r in held)
        assert sum(r["learned"] for r in held) == sum(len(encode(text)) for text, learned in parts or [] if learned)
    assert not pieces
    for held in sequences.values():
        held.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in held]).tolist()
        assert [r["offset"] for r in held] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
        assert len(held) <= 4 and sum(r["learned"] for r in held) <= 100


def test_the_word_table_stays_small():
    """A worker keeps its table between tasks, so rare words must not pile up in it."""
    tokenizer = packing.WordTokenizer(TOKENIZER)
    for at in range(0, 200_000, 20_000):
        words = [f"w{i}" for i in range(at, at + 20_000)]  # made up for the test
        tokenizer.encode(pa.array([" ".join(words)]))
        assert tokenizer.held_bytes < 24 << 20


def test_known_words_are_not_encoded_again():
    """Encoding is the costly part, so the table must hold the words of many slices of text."""
    tokenizer = packing.WordTokenizer(TOKENIZER)
    slices = [pa.array([" ".join(f"w{i}" for i in range(at, at + 20_000))]) for at in range(0, 200_000, 20_000)]  # made up for the test
    first = [tokenizer.encode(texts)[0].tolist() for texts in slices][0]
    tokenizer.tokenizer = None
    assert tokenizer.encode(slices[0])[0].tolist() == first


@pytest.mark.parametrize("table_bytes", [packing.TABLE_BYTES, 2000])
def test_word_by_word_ids_are_those_of_whole_texts(monkeypatch, table_bytes):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "TABLE_BYTES", table_bytes)
    tokenizer, plain = packing.WordTokenizer(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    # The texts are made up for the test.
    marks = [f"{chr(c)}{mark}b{chr(c)}{mark}." for c in range(0x21, 0x250) for mark in ".,;:!?)\"'*#$%&|>"]
    texts = [*marks, "It's John's, they'll say: 'tis WELL-known... (3.14%)!!", "e\u0301. E\u0301tude*** \u0130.I", "a<|endoftext|>b", "''s 's's x''t", "", None, "w" * 5000]
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        ids, starts = tokenizer.encode(pa.array(part, pa.string()))
        for text, lo, hi in zip(part, starts, starts[1:]):
            assert ids[lo:hi].tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1], text
