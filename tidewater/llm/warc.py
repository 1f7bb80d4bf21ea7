"""Write pages as WARC archives compressed with a shared dictionary.

Each archive begins with a skippable frame that holds a Zstandard dictionary
built from its own records; every record follows as a frame of its own, so
one can be read without the others.  Repeated payloads are stored once and
revisited.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import stash, text_slices

# Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
ARCHIVE_BYTES = 32 << 20
LEAST_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit names the record that holds the payload instead of repeating it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[^\x21-\x7e]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "") or "about:blank"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_name(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_archive(records: list[bytes]) -> bytes:
    """Records as one archive; the dictionary is built from records spread evenly over it."""
    step = max(1, -(-sum(map(len, records)) // SAMPLE_BYTES))
    samples = [r[: 64 << 10] for r in records[::step]]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8, steps=1).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from: their text itself is the dictionary
        trained = b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")
    writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained), write_checksum=True)
    return struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained + b"".join(writer.compress(r) for r in records)


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    view, at = memoryview(data), 8 + size
    while at < len(view):
        frame, parts, step = reader.decompressobj(), [], 4096
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at : at + step]))
            at, step = min(at + step, len(view)), 2 * step
        at -= len(frame.unused_data)
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        yield fields, block[: int(fields["content-length"])]


def _write(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    close = lambda: pa.RecordBatch.from_arrays([pa.array([f"{uuid.uuid5(uuid.NAMESPACE_URL, hashlib.sha1(b''.join(held)).hexdigest())}.warc.zst"]), pa.array([len(held)], pa.int64()), pa.array([build_archive(held)], pa.binary())], names=["name", "records", "content"])
    for batch in batches:
        for part in text_slices(batch, "html", ARCHIVE_BYTES // 2):
            for page_id, url, html, refers_to in zip(*(part[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                held.append(record(page_id, url, (html or "").encode(), refers_to, date))
                size += len(held[-1])
            if size >= ARCHIVE_BYTES:
                yield close()
                held, size = [], 0
    if held:
        yield close()


def write_archives(pages: DataFrame, date: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """Archives of all pages, as rows of name, records and content in the shared work folder.

    Spark's own writer commits the table, so a task that is lost or repeated
    leaves no half-written or double archive.  ``save_archives`` writes the
    files out.

    The payload is the html; null counts as empty.  Of pages with equal
    payloads of 1000 bytes or more, the one with the largest page_id holds it
    and others revisit it.  Pages with a null page_id only revisit, or hold
    their payload when no other page has it; rows that share the largest
    page_id all hold it.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    large = F.octet_length("html") >= LEAST_REVISIT_BYTES
    rows = rows.withColumn("digest", F.when(large, F.sha2("html", 256)))
    holders = rows.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1 and holder is not null")
    # Small pages have no digest; in the join they would all meet in one task.
    small = rows.where("digest is null").withColumn("holder", F.lit(None).cast("long"))
    rows = rows.where("digest is not null").join(holders.drop("n"), "digest", "left").unionByName(small)
    rows = rows.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")))
    return stash(rows.select("page_id", "url", "html", "refers_to").mapInArrow(partial(_write, date=date), "name string, records long, content binary"), "archives")


def save_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive as a file of its name below a folder that all executors mount; returns name and bytes."""

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"].to_pylist()):
                part = os.path.join(folder, f".{name}.{uuid.uuid4().hex}")
                with open(part, "wb") as file:
                    file.write(content)
                os.replace(part, os.path.join(folder, name))
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(content)], pa.int64())], names=["name", "bytes"])

    return archives.select("name", "content").mapInArrow(save, "name string, bytes long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda name: int(name[10:-1]) if name and name != _name(None) else None
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in read_archive(content.as_buffer().to_pybytes()):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = base64.b32decode(fields["warc-payload-digest"][5:])
                if fields["warc-type"] == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
                    raise ValueError(f"damaged record {fields['warc-record-id']}")
                rows.append((number(fields["warc-record-id"]), fields["warc-target-uri"], size, digest.hex(), fields["warc-type"], number(fields.get("warc-refers-to")), payload if fields["warc-type"] == "response" else None))
            ids, urls, sizes, digests, kinds, refers, payloads = zip(*rows)
            arrays = [pa.array(ids, pa.int64()), pa.array(urls), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(kinds), pa.array(refers, pa.int64()), pa.array(payloads, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record; payloads are checked against their digests.  Revisits have a null payload."""
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return archives.select("content").mapInArrow(_read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list the records as read back."""
    records = read_archives(write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
