"""Build training sequences from raw documents, in stages that each read all the one before kept.

Every stage takes (spark, docs, tables_dir).  Its result is written as Parquet
and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.credentials import BASE_RULES, MORE_RULES, mask_secrets
from tidewater.llm.mixing import cycle_weights, repeat_documents
from tidewater.llm.neardup import near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality import keep_good
from tidewater.llm.shared import stash


def measured(docs: DataFrame) -> DataFrame:
    """The column n_chars, where there is one, as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def reject_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules or the anomaly score."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Where rows of different texts share a doc_id, all of them stay, since the
    id doesn't tell which of the texts is the copy.
    """
    text = F.coalesce(F.xxhash64("text"), F.lit(0))
    shared = docs.groupBy("doc_id").agg(F.min(text).alias("lo"), F.max(text).alias("hi")).where("lo <> hi")
    copies = near_duplicates(docs).where("not kept").select("doc_id").join(shared, "doc_id", "left_anti")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return measured(mask_secrets(docs, BASE_RULES + MORE_RULES))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that the sources meet their weights.

    A document that is taken twice gives two rows.
    """
    return repeat_documents(docs, cycle_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_junk),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_credentials),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stash(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
