"""Landed batches are small on disk and read back as they came."""

from pyspark.sql import functions as F

from tidewater.pipeline import snapshot_feeds
from tidewater.session import new_work_dir
from tidewater.sources.landing import land_envelopes, read_landed
from tidewater.specs import CARTS


def test_landed_pages_are_compressed_and_whole(spark, data_root):
    pages = snapshot_feeds(spark, f"{data_root}/sf0.001", 1)["carts"]
    path, n, _ = land_envelopes(pages, CARTS, new_work_dir(spark, "landed"), "baseline", "baseline_20260101_000000")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    text = pages.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    assert stored < text / 2
    landed = read_landed(spark, path, CARTS)
    assert landed.count() == n and landed.exceptAll(pages).isEmpty()
