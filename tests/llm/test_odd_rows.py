"""Nulls, empty and repeated rows, clashing columns and empty tables."""

import os
import re

import pytest

import corpus_pipeline
from tidewater.llm import credentials, languages, mixing, neardup, packing, quality, substrings, topk, urls, warc

DOCS = "doc_id long, text string, lang string, source string, size int, version string, id int, n int, key int"
LONG = " ".join(f"word{i % 97}x{i}" for i in range(60_000))
TEXTS = [(None, None), (None, "some words here"), (1, ""), (2, " \n\t "), (3, "a b c"), (3, "a b c"), (3, "other text of the same id"), (4, LONG), (5, LONG), (6, "a b c"), (7, "token = abcdefghijklmnop")]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None, "s" if i else None, 1, "v", 2, 3, 4) for i, t in TEXTS], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1), (None, 0), (4, None)], "doc_id long, quality int")


JOBS = {
    "quality": lambda docs, labels: quality.judge(docs, labels),
    "languages": lambda docs, labels: languages.identify(docs, languages.train(docs)),
    "near duplicates": lambda docs, labels: neardup.near_duplicates(docs),
    "mix": lambda docs, labels: mixing.mix_sources(docs, mixing.cycle_weights),
    "repeats": lambda docs, labels: substrings.remove_repeats(docs),
    "secrets": lambda docs, labels: credentials.find_secrets(docs, credentials.BASE_RULES),
    "masks": lambda docs, labels: credentials.mask_secrets(docs, credentials.BASE_RULES),
}


@pytest.mark.parametrize("name", JOBS)
def test_one_row_for_each_row(odd, labels, name):
    assert JOBS[name](odd, labels).count() == len(TEXTS)
    assert JOBS[name](odd.limit(0), labels).count() == 0


def test_stated_results(odd, labels):
    groups = {(r["doc_id"], r["component_id"]) for r in neardup.near_duplicates(odd).collect()}
    assert {(None, None), (1, 1), (2, 2), (5, 4), (6, 3)} <= groups
    left = {(r["doc_id"], r["n_words"] - r["n_removed"]) for r in substrings.remove_repeats(odd).collect()}
    assert {(None, 0), (None, 3), (4, 60_000), (5, 0)} <= left
    texts = {r["text"] for r in credentials.mask_secrets(odd, credentials.BASE_RULES).collect()}
    assert "[assign]" in texts and None in texts
    assert mixing.repeat_documents(odd, mixing.cycle_weights).columns == [c for c in odd.columns if c != "size"]


def test_names_that_the_jobs_use_themselves(spark):
    names = ["doc_id", "text", "source", "lang", "plan", "_size", "draw", "c0", "lettered", "a.b", "score", "taken"]
    docs = spark.createDataFrame([(1, "some words", "s", "en", *"12345678"), (2, "", None, None, *"12345678")], ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names))
    found = languages.identify(docs, None)
    assert found.columns == [n for n in names if n not in ("text", "score")] + ["lang_pred", "score"]
    assert {(r["a.b"], r["plan"], r["lang_pred"], r["score"]) for r in found.collect()} == {("6", "1", "und", 0.0)}
    mixed = mixing.repeat_documents(docs, mixing.cycle_weights)
    assert mixed.columns == names[:-1]
    assert {(r["plan"], r["_size"], r["draw"], r["a.b"]) for r in mixed.collect()} == {("1", "2", "3", "6")}


def test_texts_that_share_a_doc_id_are_not_lost(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    docs = spark.createDataFrame([(1, b), (3, a), (3, b), (4, a), (5, b)], "doc_id long, text string")
    kept = {tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert kept == {(1, b), (3, a), (3, b)}


def test_many_secrets_in_one_text(spark):
    # The checksums and passwords are made up for the test.
    lines = [f"{i:032x} é{i} password={'x' * (8 + i % 9)}{i:016x}" for i in range(1500)]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    hashes, words = re.compile("[0-9a-f]{16,}"), re.compile(r"password=(\w+)")
    expected = sorted([(m.start(), 2, m.end()) for m in hashes.finditer(text)] + [(m.start(), 0, m.end()) for m in words.finditer(text)])
    found = credentials.find_secrets(docs, credentials.BASE_RULES).first()["spans"]
    assert [(s["start"], s["rank"], s["end"]) for s in found] == expected
    masked = credentials.mask_secrets(docs, credentials.BASE_RULES).first()["text"]
    assert masked == "\n".join(f"[hex] é{i} [assign]" for i in range(1500))


def test_good_rows_are_kept_whole(odd, labels):
    kept = quality.keep_good(odd, labels)
    assert kept.columns == odd.columns and {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in quality.judge(odd, labels).where("kept").collect()}


def test_packing_of_odd_documents(spark, odd):
    rows = packing.pack_documents(odd, TOKENIZER).collect()
    assert sum(r["piece"] == 0 for r in rows) == len(TEXTS)
    assert packing.pack_documents(odd.limit(0), TOKENIZER).count() == 0


def test_odd_pages(spark, tmp_path):
    big = "<p>" + "x" * 2000
    rows = [(None, None, None), (1, "http://a.com", big), (2, "no scheme", big), (2, "no scheme", big), (None, "://é b/\r\nX: y", big), (5, "http://N.net/fr/x#y?z", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages)
    found = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in warc.read_archives(archives).collect())
    assert found == sorted([(0, "response", None), (1, "revisit", 2), (2, "response", None), (2, "response", None), (0, "revisit", 2), (5, "response", None)], key=lambda r: r[:2])
    assert {r["name"] for r in warc.save_archives(archives, str(tmp_path)).collect()} == set(os.listdir(tmp_path))
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0
    rules = spark.createDataFrame(urls.SITE_RULES, "host string, path string, verdict string")
    judged = urls.judge_urls(pages, rules)
    assert judged.count() == len(rows) and judged.where("rule = 'net/fr/' and verdict = 'block'").count() == 1
    assert urls.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(rows)
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [1.0]), (5, [1.0, 0.5]), (None, [9.0, 9.0]), (6, [float("inf"), 0.0]), (7, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in topk.nearest(vectors, "vec_id = 0").orderBy("rank").collect()]
    assert found == [(0, 1, 5, 256 * 256 + 128 * 128), (0, 2, 4, 256 * 256), (0, 3, 7, 0)]
    assert topk.nearest(vectors.limit(0), "vec_id = 0").count() == 0
    twice = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r)[:3] for r in topk.nearest(twice, "vec_id = 0").collect()) == [(0, 1, 1), (0, 2, 2)]


def test_cut_archives_are_refused():
    whole = warc.build_archive([warc.record(i, "http://a.com", b"x" * 9000 * i, None, "2026-06-01T00:00:00Z") for i in range(3)])
    assert [len(block) > 9000 * i for i, (_, block) in enumerate(warc.read_archive(whole))] == [True] * 3
    with pytest.raises(ValueError):
        list(warc.read_archive(whole[:-5]))
