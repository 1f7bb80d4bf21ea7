"""Judge URLs by a list of allowed and blocked sites and paths.

A rule is a host and the beginning of a path.  It fits the host and its
subdomains, and the longest fitting rule wins.  A blocked Bloom filter passes
the few keys of each URL that may be listed; an exact join removes the false
hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bloom import BlockedBloomFilter

SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty for a null URL and for one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substr(url, F.instr(url, "://") + 3), "#", 1)).otherwise("")
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substr(rest, F.length(host) + 1)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with host, path, rule and verdict of the column ``url``.

    ``rules`` holds host, path and verdict; it may be long.  Rules are
    compared by their length, then by that of their host.  A URL that no rule
    fits is allowed; so is a null one.  The verdict depends on the URL alone,
    so rows that repeat an id or a URL are no matter.  Columns of ``pages``
    named like the added ones are replaced.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("listed")).dropna()
    rules = rules.groupBy("rule_host", "rule_path").agg(F.max("listed").alias("listed"))
    host_key, full_key = F.xxhash64("rule_host"), F.xxhash64("rule_host", "rule_path")
    bloom = BlockedBloomFilter(rules.select(F.explode(F.array(host_key, full_key)).alias("key")))
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())
    longest = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1

    @F.pandas_udf("boolean")
    def may_be_listed(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in keys:
            yield pd.Series(bloom.may_hold(part.to_numpy(np.int64)))

    host, path = host_and_path(F.col("url"))
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.size(parts) - longest + 1, F.lit(1)), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    cuts = F.filter(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>"), lambda n: n <= F.length("path"))
    urls = pages.select("url").where("url is not null").distinct().select("url", host.alias("host"), path.alias("path"))
    hosts = urls.withColumn("rule_host", F.explode(suffixes)).where(may_be_listed(F.xxhash64("rule_host")))
    keys = hosts.withColumn("cut", F.explode(cuts)).select("url", "rule_host", F.expr("substr(path, 1, cut)").alias("rule_path"))
    hits = keys.where(may_be_listed(F.xxhash64("rule_host", "rule_path"))).join(rules, ["rule_host", "rule_path"])
    order = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = hits.groupBy("url").agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "listed"), order).alias("hit"))
    found = pages.drop("host", "path", "rule", "verdict", "hit").join(best, "url", "left")
    return found.select("*", host.alias("host"), path.alias("path"), F.col("hit.rule").alias("rule"), F.coalesce("hit.listed", F.lit("allow")).alias("verdict")).drop("hit")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the site rules let into the corpus."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
