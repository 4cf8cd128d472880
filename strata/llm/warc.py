"""Web archives (WARC 1.1) of captured pages, with a two-level capture index.

Payloads that several pages share are stored once, in the record of the page
with the smallest id; the others are revisit records that refer to it.  The
index holds a line per capture, sorted by reversed-host url key, in compressed
blocks; a sparse directory names the first key of each block.  A look-up
searches the directory, reads one block, and then the one record it wants.
"""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_files import read_files, read_range, write_bytes
from strata.llm.url_rules import host_key, url_host

#: Shorter payloads are never replaced by a revisit.
LEAST_SHARED = 100
FILE, BLOCK_LINES = 1 << 25, 3000
_END = "\r\n\r\n"
_ID = re.compile(r"<urn:page:(.*)>")
_BLOCK_HEAD = struct.Struct("<II")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CAPTURE = "page_id bigint, key string, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, path string, offset bigint, length bigint"


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``path/archive`` (WARC files) and ``path/index``, ``path/directory`` (the capture index).

    Null payloads are empty and null urls are left out of the record.  Rows with
    the same id each get their record; a page without an id is always stored in
    full.  ``date`` is the capture date written to every record.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    light = pages.select("id", F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest"))
    light.write.parquet(f"{path}/digests")
    light = spark.read.parquet(f"{path}/digests")
    shared = light.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    again = light.join(shared, "digest").where("id > first").select(F.col("id").alias("again"), F.col("digest").alias("same"), "first").distinct()
    # A table of its own, so that Spark knows its size and moves the payloads only if it is large.
    again.write.parquet(f"{path}/revisits")
    again = spark.read.parquet(f"{path}/revisits")

    pages = pages.withColumn("digest", F.sha2("payload", 256))
    known = pages.join(again, (F.col("id") == F.col("again")) & (F.col("digest") == F.col("same")), "left")
    size = F.octet_length("payload")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit("\r\n"))
    revisit = F.col("first").isNotNull()
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", name("first")), line("X-Payload-Length", size))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.when(revisit, 0).otherwise(size + len(_HTTP))),
        F.lit("\r\n"),
    )
    record = F.concat(head, F.when(revisit, "").otherwise(F.concat(F.lit(_HTTP), F.col("payload"))))
    rows, total = light.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    write_bytes(known.select(record.cast("binary").alias("bytes")), f"{path}/archive", _END, max(1, FILE * rows // (total + 1000 * rows + 1)))
    _write_index(spark, path)


def records_of(content, at: int = 0) -> Iterator[tuple[int, int, dict[str, str], memoryview]]:
    """``offset, length, header fields, block`` of each record of a WARC file."""
    data = memoryview(content)
    whole = content if isinstance(content, bytes) else bytes(content)
    while at < len(data):
        split = whole.index(b"\r\n\r\n", at)
        fields = dict(x.split(": ", 1) for x in whole[at:split].decode("utf-8", "replace").split("\r\n")[1:])
        first, last = split + 4, split + 4 + int(fields["Content-Length"])
        yield at, last + 4 - at, fields, data[first:last]
        at = last + 4


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = []
            for offset, length, fields, block in records_of(content.as_py()):
                page, refers = (int(m[1]) if (m := _ID.match(fields.get(k, ""))) and m[1] else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                if fields["WARC-Type"] == "response":
                    payload = block[len(_HTTP) :]
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                else:
                    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].partition(":")[2]
                rows.append((page, fields.get("WARC-Target-URI"), fields["WARC-Type"], refers, size, digest, path, offset, length))
            if rows:
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "path", "offset", "length"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _url_key(url):
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(host_key(url_host(url)), F.lit(" "), rest), F.lit(""))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of index lines: two lengths, the first key, and the lines compressed as an Arrow stream."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_LINES):
            part = batch.slice(at, BLOCK_LINES)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema) as out:
                out.write_batch(part)
            key, lines = part.column("key")[0].as_py().encode(), zlib.compress(sink.getvalue())
            yield pa.RecordBatch.from_arrays([pa.array([_BLOCK_HEAD.pack(len(key), len(lines)) + key + lines], pa.binary())], ["bytes"])


def _blocks(content: bytes) -> Iterator[tuple[str, int, int]]:
    """First key, offset and length of each block's lines in an index file."""
    at = 0
    while at < len(content):
        key, lines = _BLOCK_HEAD.unpack_from(content, at)
        at += _BLOCK_HEAD.size
        yield content[at : at + key].decode(), at + key, lines
        at += key + lines + 1


def _lines(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(zlib.decompress(block)).read_all()


def _write_index(spark: SparkSession, path: str) -> None:
    found = read_files(spark, f"{path}/archive").mapInArrow(_captures, _CAPTURE.replace("key string, ", ""))
    captures = found.withColumn("key", _url_key(F.col("url"))).select(*[c.split()[0] for c in _CAPTURE.split(", ")])
    order = ["key", "path", "offset"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_bytes(captures.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(_pack, "bytes binary"), f"{path}/index", "\n")

    def directory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = [(key, name, at, size) for key, at, size in _blocks(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "path", "offset", "length"])

    read_files(spark, f"{path}/index").mapInArrow(directory, "key string, path string, offset bigint, length bigint").write.parquet(f"{path}/directory")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in an archive's index, with its record's place."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                whole = content.as_py()
                for _, at, size in _blocks(whole):
                    yield from _lines(whole[at : at + size]).to_batches()

    return read_files(spark, f"{path}/index").mapInArrow(unpack, _CAPTURE)


class Archive:
    """Look-ups by url in an archive; holds the sparse directory only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.blocks = sorted(tuple(r) for r in spark.read.parquet(f"{path}/directory").collect())

    def find(self, url: str) -> list[dict]:
        """Captures of exactly this url, in the order of the index."""
        key = self.spark.range(1).select(_url_key(F.lit(url))).first()[0]
        first = max(0, bisect_left(self.blocks, (key,)) - 1)
        found = []
        for start, path, offset, length in self.blocks[first:]:
            if start > key:
                break
            lines = _lines(read_range(path, offset, length))
            keys = lines.column("key").to_pylist()
            at = bisect_left(keys, key)
            while at < len(keys) and keys[at] == key:
                found += [r for r in lines.slice(at, 1).to_pylist() if r["url"] == url]
                at += 1
        return found

    def payload(self, capture: dict) -> bytes:
        """The stored payload of a response; empty for a revisit."""
        record = read_range(capture["path"], capture["offset"], capture["length"])
        return bytes(next(records_of(record))[3])[len(_HTTP) :]
