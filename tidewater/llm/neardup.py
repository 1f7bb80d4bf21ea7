"""Near-duplicate documents by SuperMinHash signatures.

Documents are linked when their sets of word shingles have a Jaccard
similarity of at least a threshold.  Candidates come from equal bands of
SuperMinHash signatures; links are confirmed on the full sets; linked
documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bloom import BlockedBloomFilter
from tidewater.llm.components import components, union_find
from tidewater.llm.shared import mix, stash, text_slices, window_hashes, windows_within, word_hashes

# A pair at similarity 0.8 shares none of 32 bands of 5 values with odds of 3 in a million.
BANDS, ROWS = 32, 5
# Two documents with a common near-duplicate at 0.8 each are at least so similar; families form at this level.
FAMILY_PERCENT = 50
BLOCK_SHINGLES = 150_000
# Fewer than 65 % of 160 signature slots agree for a pair at similarity 0.8 with odds of 3 in a million.
SLACK_PERCENT = 15
BLOCK_MEMBERS = 1024
SLICE_BYTES = 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text of fewer words than ``size`` has its whole word sequence as the
    only shingle; one without words has none.
    """
    hashes, starts = word_hashes(pc.ascii_lower(texts))
    at, owner = windows_within(starts, size)
    values = window_hashes(hashes, size)[at] if len(at) else np.empty(0, np.uint64)
    short = np.flatnonzero((np.diff(starts) > 0) & (np.diff(starts) < size))
    whole = [xxhash.xxh3_64_intdigest(hashes[starts[i] : starts[i + 1]].tobytes()) for i in short.tolist()]
    values, owner = np.concatenate([values, np.array(whole, np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[fresh], owner[fresh]
    return values, np.searchsorted(owner, np.arange(len(starts)))


def super_minhash(values: np.ndarray, starts: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row per set.

    Each element draws a random permutation of the slots and gives the slot
    at its position j a value in [j, j + 1); a slot keeps its smallest value.
    A set is finished as soon as all its slots hold values of positions seen
    so far, so large sets stop after one or two positions.
    """
    count = len(starts) - 1
    signature = np.full((count, slots), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(count), np.diff(starts))
    places: np.ndarray | None = None
    for level in range(slots):
        draw = mix(values + np.uint64((level + 1) * 0xA0761D6478BD642F % (1 << 64)))
        rank = (np.uint64(level) << np.uint64(48)) | (draw >> np.uint64(16))
        pick = level + ((draw & np.uint64(0xFFFF)) * np.uint64(slots - level) >> np.uint64(16)).astype(np.int64)
        if places is None:
            slot, first = pick, pick
        else:
            rows = np.arange(len(values))
            slot = places[rows, pick].astype(np.int64)
            places[rows, pick] = places[:, level]
        np.minimum.at(signature.reshape(-1), owner * slots + slot, rank)
        open_sets = signature.max(1) >= np.uint64(level + 1) << np.uint64(48)
        more = open_sets[owner]
        if not more.any():
            break
        if places is None:
            values, owner, first = values[more], owner[more], first[more]
            places = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(values), 1))
            places[np.arange(len(values)), first] = 0
        elif not more.all():
            values, owner, places = values[more], owner[more], places[more]
    return signature


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            values, starts = shingle_sets(part["text"], size)
            signature = super_minhash(values, starts, BANDS * ROWS).reshape(len(part), BANDS, ROWS)
            keys = np.full((len(part), BANDS), 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, row])
            marks = pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())
            same = [xxhash.xxh3_128_digest(values[a:b].tobytes()) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(starts)), pa.array(same, pa.binary()), bands, marks], names=["doc_id", "n_shingles", "same", "bands", "marks"])


def _sets(batches: Iterator[pa.RecordBatch], size: int, wanted: BlockedBloomFilter) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array(wanted.may_hold(batch["key"].to_numpy())))
        for part in text_slices(batch, "text", SLICE_BYTES):
            values, starts = shingle_sets(part["text"], size)
            packed = [values[a:b].tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(packed, pa.binary())], names=["id", "shingles"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Intersection size of the two sets of each pair."""
    for batch in batches:
        shared = []
        for x, y in zip(batch["x"], batch["y"]):
            both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
            both.sort()
            shared.append(int(np.count_nonzero(both[1:] == both[:-1])))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["bands"], batch["n"], pa.array(shared, pa.int64())], names=["a", "b", "bands", "n", "shared"])


def _resembling(table: pa.Table, percent: int) -> pa.Table:
    """As few links as join all documents whose signatures agree in ``percent`` of the slots."""
    ids = table["id"].to_numpy()
    marks = np.array([np.frombuffer(x.as_buffer(), np.uint8) for x in table["marks"]])
    agree = np.zeros((len(ids), len(ids)), np.uint16)
    for slot in marks.T:
        agree += slot[:, None] == slot[None, :]
    a, b = np.nonzero(np.triu(100 * agree.astype(np.int32) >= percent * marks.shape[1], 1))
    ids, roots = union_find(ids[a], ids[b])
    linked = ids != roots
    return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(roots[linked], pa.int64())})


def _links_within(table: pa.Table, percent: int) -> pa.Table:
    """Links between the groups found so far, over all pairs of the given documents."""
    groups = table["linked"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = df[column] > 1
    rank = np.cumsum(df > 1) - 1
    row, column = row[common], rank[column[common]]
    shared, width = np.zeros((len(sets), len(sets)), np.float32), 2048
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    cuts = np.searchsorted(column, np.arange(0, int(column.max(initial=-1)) + 1 + width, width))
    for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        held = np.zeros((len(sets), width), np.float32)
        held[row[lo:hi], column[lo:hi] - k * width] = 1
        shared += held @ held.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    a, b = np.nonzero(np.triu(linked, 1) & (groups[:, None] != groups[None, :]))
    ids, roots = union_find(groups[a], groups[b])
    return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(roots, pa.int64())})


def _block_pairs(members: DataFrame, *columns: str) -> DataFrame:
    """Deal the members of each group into its number of ``blocks``, with a row for each pair (i, j) that a block is in."""
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), *columns)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles have a similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (that document itself), one row per row of ``docs``.

    Documents with equal sets count as one from the start, so thousands of
    copies cost no more than two.  Of the others that share a band, each is
    compared with one document of the band, which finds most groups.  Those
    far from it are compared with each other by signature, and join the
    family of documents they resemble.  Where a family of similar documents
    still falls into several groups, its documents are compared with each
    other in blocks of bounded size, since any of them may link two groups.

    Letters A-Z are folded.  A null or empty text has no shingles and stands
    alone.  Rows with a null doc_id stand alone with a null component and are
    kept.  Rows that share a doc_id but not the text also share the links found
    under that id, and each gets the group of its own text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = stash(docs.mapInArrow(partial(_sketch, size=words), "doc_id long, n_shingles long, same binary, bands array<long>, marks binary"), "sketches")
    real = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = stash(real.groupBy("same").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("marks", "doc_id").alias("marks"), F.min("n_shingles").alias("n")), "classes")

    # Everyone in a band is compared with the band's member that comes first in one random order.
    banded = classes.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min(F.struct(F.xxhash64("id").alias("draw"), "id"))["id"].alias("hub"), F.count("*").alias("size")).where("size > 1")
    pairs = banded.join(hubs, "band").where("id <> hub").groupBy(F.col("id").alias("a"), F.col("hub").alias("b"))
    pairs = stash(pairs.agg(F.collect_set("band").alias("bands")), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # The filter spares most other documents; sets of a few more than wanted are never joined.
    wanted = BlockedBloomFilter(wanted.select(F.xxhash64("id").alias("key")))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), F.xxhash64("doc_id").alias("key"), "text")
    sets = stash(texts.mapInArrow(partial(_sets, size=words, wanted=wanted), "id long, shingles binary"), "shingles")
    x, y = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    sizes = (F.octet_length("x") + F.octet_length("y")).cast("long") / 8
    both = pairs.join(x, "a").join(y, "b").select("a", "b", "bands", sizes.cast("long").alias("n"), "x", "y")
    compared = stash(both.mapInArrow(_overlaps, "a long, b long, bands array<long>, n long, shared long"), "overlaps")
    alike = lambda level: compared.where(F.col("shared") * 100 >= (F.col("n") - F.col("shared")) * level)
    linked = components(alike(percent))
    family_percent = min(FAMILY_PERCENT, percent)

    # Distances (1 - similarity) obey the triangle inequality: who is this close to the hub has all its
    # near-duplicates in the hub's family.  The others of a band are compared with each other by signature.
    settled = 100 - percent + family_percent
    apart = compared.where(F.col("shared") * 100 < (F.col("n") - F.col("shared")) * settled)
    apart = stash(apart.select(F.explode("bands").alias("band"), F.col("a").alias("id")).distinct(), "apart")
    crowds = apart.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"), F.count("*").alias("size")).where("size > 1")
    seen = _block_pairs(apart.join(crowds, "band").join(classes.select("id", "marks"), "id"), "band", "id", "marks")

    def resembling(block_pair: pa.Table) -> pa.Table:
        return _resembling(block_pair, percent - SLACK_PERCENT)

    resembled = seen.groupBy("band", "i", "j").applyInArrow(resembling, "a long, b long")
    families = components(alike(family_percent).select("a", "b").unionByName(resembled))

    # Families that hold more than one group are compared in full, a pair of blocks at a time.
    members = families.unionByName(families.select(F.col("component").alias("id"), "component").distinct())
    members = members.join(linked.withColumnRenamed("component", "linked"), "id", "left").withColumn("linked", F.coalesce("linked", "id"))
    members = members.join(classes.select("id", "n"), "id")
    fill = F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_MEMBERS)
    split = members.groupBy("component").agg(F.min("linked").alias("lo"), F.max("linked").alias("hi"), F.ceil(fill).cast("int").alias("blocks")).where("lo < hi")
    split = split.select("component", "blocks")
    met = _block_pairs(members.join(split, "component").join(sets, "id"), "component", "linked", "shingles")

    def links(block_pair: pa.Table) -> pa.Table:
        return _links_within(block_pair, percent)

    late = met.groupBy("component", "i", "j").applyInArrow(links, "a long, b long")
    grouped = linked.select(F.col("id").alias("a"), F.col("component").alias("b"))
    final = components(grouped.unionByName(late))

    labels = classes.join(final, "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    found = sketched.drop("bands", "marks").join(labels, "same", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=2)
