"""Every corpus job against a plain calculation of the same result."""

import hashlib
import json
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.llm import credentials, languages, mixing, neardup, packing, quality, substrings, topk, urls, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_counting_many_texts_takes_no_more_memory():
    """A worker gets thousands of texts at once, and the words of all would take many times their room."""
    texts = [" ".join(f"w{i * k % 5003}" for i in range(2000)) for k in range(1, 101)]  # made up for the test
    peaks, counts = [], []
    for times in (1, 6):
        tracemalloc.start()
        counts.append(quality.rule_statistics(pa.array(texts * times)))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]
    assert counts[1].to_numpy().tolist() == counts[0].to_numpy().tolist() * 6


def test_quality_counts_and_verdicts(spark, tables):
    docs, labels = rows_of(tables, "documents"), {r["doc_id"]: r["quality"] for r in rows_of(tables, "labels")}
    found = {r["doc_id"]: r for r in quality.document_quality(spark, tables).collect()}
    assert len(found) == len(docs)
    kept = Counter()
    for doc in docs:
        text, r = doc["text"] or "", found[doc["doc_id"]]
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered |= set(range(i, i + 8))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert r["base_failed"] == failed and not (failed and r["kept"])
        if not failed and doc["doc_id"] in labels:
            kept[labels[doc["doc_id"]], r["kept"]] += 1
    assert kept[1, False] <= 0.01 * kept[1, True]
    assert kept[0, True] <= 0.02 * kept[0, False]


def test_junk_of_stuttered_words_is_rejected(spark):
    # The texts are made up for the test.
    rng = np.random.default_rng(3)
    plain = [" ".join(f"w{k}" for k in rng.permutation(200)[:80]) for _ in range(400)]
    junk = [" ".join(f"w{k}" for k in rng.permutation(200)[:12] for _ in range(6)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(plain + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(420)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality.keep_good(docs, labels).collect()} == set(range(400))


def test_languages_of_held_out_documents(spark, tables):
    truth = {r["doc_id"]: r["lang"] for r in rows_of(tables, "documents")}
    rows = languages.document_languages(spark, tables).collect()
    assert len(rows) == len(truth)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r["held_out"] and truth[r["doc_id"]]]
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held]) > 0.95


def brute_groups(docs, size):
    sets = {}
    for doc in docs:
        words = WORD.findall((doc["text"] or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc["doc_id"]] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    for i in sorted(sets):
        shared = Counter(j for x in sets[i] for j in holders[x] if j < i)
        for j, n in shared.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n) and root(i) != root(j):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_duplicate_groups(spark, tables):
    rows = neardup.similar_documents(spark, tables).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert found == brute_groups(rows_of(tables, "documents"), 2)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_mix_meets_its_targets(spark, tables):
    docs = rows_of(tables, "documents")
    rows = mixing.source_mix(spark, tables).collect()
    again = {r["doc_id"]: r["taken"] for r in mixing.source_mix(spark, tables).collect()}
    source, sizes, taken = {d["doc_id"]: d["source"] for d in docs}, Counter(), Counter()
    for r in rows:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] <= 2 * r["size"] and again[r["doc_id"]] == r["taken"]
    assert {r["doc_id"]: r["size"] for r in rows} == {d["doc_id"]: len(WORD.findall(d["text"] or "")) for d in docs}
    for r in rows:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] <= 2 * sizes[s] + 1e-6
        assert abs(taken[s] - r["target"]) < 10
    assert sum({source[r["doc_id"]]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_targets_of_weighted_sources(spark):
    # a has 10 words, b 100, c 200 and null 90: 600 words by weights 3, 1, 2, 3 would give a 200, so it stops at 20.
    # The other 580 go 1 : 2 : 3, which gives null 290; it stops at 180, and 400 are left for b and c.
    docs = spark.createDataFrame([("a", 10), ("b", 100), ("c", 200), (None, 90)], "source string, n int").selectExpr("n as doc_id", "source", "repeat('w ', n) as text")
    found = {r["source"]: (r["target"], r["taken"]) for r in mixing.mix_sources(docs, mixing.cycle_weights).collect()}
    assert {s: (round(target, 6), taken) for s, (target, taken) in found.items()} == {"a": (20, 20), "b": (133.333333, 133), "c": (266.666667, 267), None: (180, 180)}


def test_target_just_below_a_whole_copy(spark):
    docs = spark.createDataFrame([(i, "a b c d e", "small" if i < 2 else "large") for i in range(20)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, lambda names: [90.3, 9.7], total_share=1).collect()
    assert [r["taken"] for r in mixed if r["source"] == "small"] == [5, 5]
    assert sum(r["taken"] for r in mixed) == 100


@pytest.mark.parametrize("parts, fan", [(1, 256), (7, 256), (7, 4)])
def test_repeated_passages_go(spark, tables, monkeypatch, parts, fan):
    monkeypatch.setattr(substrings, "FAN", fan)  # a small one sends windows to their buckets in several steps
    if fan == 4:
        monkeypatch.setattr(substrings, "CHARS_PER_BUCKET", 50_000)
    docs = sorted(rows_of(tables, "documents"), key=lambda d: d["doc_id"])
    spread = spark.read.parquet(f"{tables}/documents.parquet").repartition(parts)
    kept = substrings.remove_repeats(spread).select("doc_id", "n_words", "n_removed", "kept_sha256")
    found = {r["doc_id"]: tuple(r)[1:] for r in kept.collect()}
    assert len(found) == len(docs)
    seen = set()
    for doc in docs:
        words = WORD.findall(doc["text"] or "")
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen |= set(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found[doc["doc_id"]] == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_mixing_needs_no_python_workers(spark):
    for rows in ([(1, "a", "one two three"), (2, None, "four")], []):
        docs = spark.createDataFrame(pa.Table.from_pylist([dict(zip(("doc_id", "source", "text"), r)) for r in rows], pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("text", pa.string())])))
        mixed = mixing.mix_sources(docs, mixing.cycle_weights)
        assert mixed.count() == len(rows)
        assert "ExistingRDD" not in (plan := mixed._jdf.queryExecution().toString()) and "LogicalRDD" not in plan


def test_page_verdicts(spark, tables):
    found = {r["page_id"]: tuple(r)[1:] for r in urls.page_verdicts(spark, tables).collect()}
    for page in rows_of(tables, "pages"):
        host = path = ""
        if "://" in (page["url"] or ""):
            host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", page["url"].split("://", 1)[1], re.S).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in urls.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert found[page["page_id"]] == (host, path, rule, verdict)


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_secrets(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_secrets(spark, tables):
    found = {r["doc_id"]: r for r in credentials.document_secrets(spark, tables).collect()}
    docs = rows_of(tables, "documents")
    assert len(found) == len(docs)
    for doc in docs:
        spans, r = plain_secrets(doc["text"] or ""), found[doc["doc_id"]]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == k for s in spans) for k in range(3)]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r["spans"].split(","))


@pytest.mark.parametrize("shard_rows", [16_384, 60])
def test_similar_vectors(spark, tables, monkeypatch, shard_rows):
    monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
    rows = [(r["vec_id"], np.floor(256 * np.array(r["embedding"], float)).astype(int)) for r in rows_of(tables, "embeddings") if r["embedding"]]
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    expected = []
    for q in np.flatnonzero(ids % 50 == 0):
        best = sorted((-int(s), int(i)) for s, i in zip(matrix @ matrix[q], ids) if i != ids[q])[:5]
        expected += [(int(ids[q]), k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, topk.similar_vectors(spark, tables).collect())) == sorted(expected)


def test_archives_round_trip(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in rows_of(tables, "pages")}
    last = {}
    for page_id in sorted(pages):
        last[pages[page_id]] = page_id
    found = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(spark, tables).collect()}
    for page_id, html in pages.items():
        holder = last[html] if len(html) >= 1000 else page_id
        expected = ("response", None) if holder == page_id else ("revisit", holder)
        assert found[page_id] == (len(html), hashlib.sha1(html).hexdigest(), *expected)


@pytest.mark.parametrize("pieces_per_task", [100_000, 40])
def test_packing(spark, tables, monkeypatch, pieces_per_task):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", pieces_per_task)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = rows_of(tables, "documents")
    texts = [d["text"] or "" for d in docs]
    rows = packing.packed_documents(spark, tables).collect()
    pieces, sequences = {(r["doc_id"], r["piece"]): r for r in rows}, defaultdict(list)
    total = 0
    for doc, encoded in zip(docs, tokenizer.encode_batch(texts, add_special_tokens=False)):
        ids = np.array(encoded.ids + [1], "<u4")
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            r, part = pieces.pop((doc["doc_id"], piece)), ids[start : start + 4096]
            assert (r["start"], r["length"], r["ids_crc32"]) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-total // 4096) + 1


def test_no_task_packs_all_documents_of_half_a_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 100)
    docs = spark.range(1000).selectExpr("id as doc_id", "repeat('the ', cast(1400 + id % 600 as int)) as text")
    rows = packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1000))
    assert len({r["sequence_id"] for r in rows}) == 500
    assert max(Counter(r["sequence_id"] >> 32 for r in rows).values()) < 200
