"""Mix sources to target weights by capped water-filling.

Sources share a budget of words by weight.  A source is never repeated more
than ``max_epochs`` times; what it can't take goes to the others by weight.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import WORD, quoted, stash

BUCKETS = 4096
PLAN = pa.schema([("mixed", pa.string()), ("source_size", pa.int64()), ("target", pa.float64()), ("copies", pa.int32()), ("extra", pa.int64())])
ADDED = {"size", "source_size", "target", "taken", "copies", "partial"}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sizes: dict[str | None, int], weights: dict[str | None, float], budget: float, max_epochs: float) -> dict[str | None, float]:
    """Words to take from each source: shares by weight, clamped at ``max_epochs`` times its size."""
    targets: dict[str | None, float] = {}
    free = {s for s in sizes if weights.get(s, 0) > 0}
    while free:
        level = (budget - sum(targets.values())) / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] >= max_epochs * sizes[s]}
        targets |= {s: max_epochs * sizes[s] for s in full} or {s: level * weights[s] for s in free}
        free = free - full if full else set()
    return {s: float(targets.get(s, 0.0)) for s in sizes}


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], total_share: float = 1.5, max_epochs: float = 2, seed: int = 11) -> DataFrame:
    """``docs`` with the words that the mix takes of each document.

    ``weigh`` gets the sorted source names (null last) and returns a weight
    for each; the list of sources is configuration-sized and the only thing
    the driver holds.  Every document of a source is taken ``copies`` whole
    times.  The rest of the target is filled with one more copy of documents
    in an order drawn from ``seed``; the last of them gives only its first
    words, so that each source meets its target to the word.  ``partial``
    counts the words of the extra copy and ``taken`` all; size, source_size
    and target are added too.  Columns of ``docs`` with these names are
    replaced.

    A null or empty text has size 0 and is taken 0 words.  Null is a source of
    its own.  Rows that share doc_id and text length are drawn together.
    """
    drawn = {"size": word_count(F.col("text")), "draw": F.xxhash64(F.lit(seed), "doc_id", F.length("text"))}
    sized = stash(docs.select("source", *[x.alias(name) for name, x in drawn.items()]), "document-sizes")
    bucket = F.pmod("draw", F.lit(BUCKETS))
    by_bucket = stash(sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")), "source-sizes")
    sizes = {r["source"]: r["words"] for r in by_bucket.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = water_fill(sizes, dict(zip(names, weigh(names))), total_share * sum(sizes.values()), max_epochs)
    rows = [dict(zip(PLAN.names, (s, sizes[s], targets[s], *divmod(round(targets[s]), max(sizes[s], 1))))) for s in names]
    # Rows of an Arrow table become part of the plan; those of a list would be read by Python workers, which stay.
    plan = docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, PLAN))

    # The extra words of a source run out in one bucket of the drawn order, and there at one draw.
    ahead = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    edge = by_bucket.withColumn("ahead", ahead).join(F.broadcast(plan), F.expr("source <=> mixed"))
    edge = edge.where("ahead <= extra and extra < ahead + words").select("mixed", "bucket", F.col("extra").alias("wanted"), "ahead")
    inside = sized.join(F.broadcast(edge), F.expr("source <=> mixed") & (bucket == F.col("bucket")))
    inside = inside.groupBy("mixed", "bucket", "wanted", "ahead", "draw").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    before = F.col("ahead") + F.sum("words").over(Window.partitionBy("mixed").orderBy("draw")) - F.col("words")
    last = inside.withColumn("before", before).where("before <= wanted and wanted < before + words")
    last = last.select(F.col("mixed").alias("ended"), "bucket", F.col("draw").alias("last"), F.expr("(wanted - before) div n").alias("rest"))
    plan = plan.join(last, F.expr("mixed <=> ended"), "left").select(F.struct("*").alias("plan"))

    own = [c for c in docs.columns if c.lower() not in ADDED]
    # Columns go by number here, so that no name can clash.
    numbered = [F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(own)]
    joined = docs.select(*numbered, F.col("source").alias("origin"), *[x.alias(name) for name, x in drawn.items()]).join(F.broadcast(plan), F.expr("origin <=> plan.mixed"))
    place = F.struct(F.pmod("draw", F.lit(BUCKETS)), F.col("draw"))
    end = F.struct("plan.bucket", "plan.last")
    partial = F.when(F.col("plan.last").isNull() | (place > end), 0).when(place < end, F.col("size")).otherwise(F.least("plan.rest", "size"))
    partial = F.when(F.col("plan.extra") > 0, partial).otherwise(0).cast("long")
    taken = F.col("size") * F.col("plan.copies") + partial
    return joined.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(own)], "size", "plan.source_size", "plan.target", taken.alias("taken"), "plan.copies", partial.alias("partial"))


def repeat_documents(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]]) -> DataFrame:
    """The mixed corpus: a row for every copy of a document.

    A document of which the mix takes a part is added whole where that part is
    half of it or more, and else left out: whichever is nearer to the target.
    Documents without words are kept once.  Columns of ``docs`` named like
    those that the mix adds are left out.
    """
    mixed = mix_sources(docs, weigh)
    extra = F.when((F.col("partial") > 0) & (F.col("partial") * 2 >= F.col("size")), 1).otherwise(0)
    times = F.greatest(F.col("copies") + extra, F.when(F.col("size") == 0, 1).otherwise(0))
    mixed = mixed.withColumn("taken", F.explode(F.array_repeat(F.lit(0), times)))
    return mixed.select([quoted(c) for c in docs.columns if c.lower() not in ADDED])


def cycle_weights(names: list[str | None]) -> list[float]:
    """Weights 3, 1, 2, repeating over the sorted sources."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(names))]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from every document so that the sources meet their weights."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), cycle_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "partial")
