"""The stages from raw documents to packed sequences, one after the other."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from tidewater.llm import credentials, neardup, quality
from tidewater.llm.shared import stash


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """What each stage but the last returns, after the documents themselves."""
    tables = f"{data_root}/sf0.001"
    found = [spark.read.parquet(f"{tables}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found.append(stash(stage(spark, found[-1], tables), name.replace(" ", "-")))
    return found


def ids(docs):
    return Counter(r["doc_id"] for r in docs.select("doc_id").collect())


def test_every_stage_takes_effect(spark, data_root, stages):
    docs, good, single, masked, mixed = stages
    assert all(stage.columns == docs.columns for stage in stages)
    labels = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet")
    assert ids(good) == ids(quality.judge(docs, labels).where("kept"))
    assert ids(single) == ids(neardup.near_duplicates(good).where("kept"))
    assert ids(masked) == ids(single)
    left = credentials.find_secrets(masked, credentials.BASE_RULES + credentials.MORE_RULES)
    assert left.where("size(spans) > 0").isEmpty()
    assert set(ids(mixed)) <= set(ids(masked)) and max(ids(mixed).values()) <= 2


def test_mixed_documents_are_whole(stages):
    texts = [Counter((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()) for docs in stages[-2:]]
    assert set(texts[1]) <= set(texts[0])


def test_all_mixed_documents_are_packed(spark, data_root, stages):
    packed = corpus_pipeline.STAGES[-1][1](spark, stages[-1], os.path.join(data_root, "sf0.001"))
    assert ids(packed.where("piece = 0")) == ids(stages[-1])
