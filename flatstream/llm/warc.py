"""Web pages to WARC archives and back.

Pages are dealt to shards by ranges of their id, so that each shard holds about
the same number of bytes and the files are the same on every run. A task writes
a shard in id order and starts a new file once the compressed size reaches the
limit. Headers and digests are made anew from the page.

Files get a temporary name of their own for each attempt. What the successful
attempts wrote is listed in a table; only those files are renamed, and the
manifest of final names is written last. A reader follows the manifest, so it
never sees a file of a lost or repeated task.

Pages with equal payloads are stored once: the others refer to that record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstream.llm.store import small_side, stored

#: Smaller payloads are always stored in full: a reference would take as much room.
LEAST_REVISIT = 1000
#: Most tasks that archives are dealt to for reading.
READERS = 10_000
#: Ranges of ids that are weighed to cut the shards.
BLOCKS = 10_000
RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def page_of(header: str | None) -> int | None:
    found = RECORD_ID.fullmatch(header or "")
    return int(found[1]) if found else None


def base32_sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit that keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else record_id(page_id)[1:-1],
        "WARC-Payload-Digest": base32_sha1(payload), "WARC-Block-Digest": base32_sha1(block),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = record_id(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return compressed(headers, block)


def compressed(headers: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member of its own, without a time stamp."""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class ShardWriter:
    """Files of one shard, under temporary names."""

    def __init__(self, folder: str, shard: int, date: str, file_bytes: int) -> None:
        self.files, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.date, self.file_bytes, self.out, self.number = shard, date, file_bytes, None, 0
        self.done: list[tuple[str, str, int, int]] = []

    def write(self, data: bytes) -> None:
        if self.out is None:
            self.name, self.size, self.count = f"pages-{self.shard:06}-{self.number:04}.warc.gz", 0, 0
            self.temporary = f"_{self.name}.{uuid.uuid4().hex}"
            self.out, self.number = self.files.open_output_stream(f"{self.path}/{self.temporary}"), self.number + 1
            about = f"software: flatstream\r\nfilename: {self.name}\r\n".encode()
            self.put(compressed({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": self.date,
                                 "Content-Type": "application/warc-fields", "Content-Length": str(len(about))}, about))
        self.put(data)
        self.count += 1
        if self.size >= self.file_bytes:
            self.close()

    def put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> list[tuple[str, str, int, int]]:
        if self.out is not None:
            self.out.close()
            self.done.append((self.temporary, self.name, self.count, self.size))
            self.out = None
        return self.done


FILES = "temporary string, name string, records bigint, bytes bigint"


def file_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["temporary", "name", "records", "bytes"])


def write_batches(folder: str, date: str, file_bytes: int):
    """Writes rows sorted by shard, page and payload digest; a page's reference comes just before it."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, refers = None, (None, None, None)
        for batch in batches:
            for shard, page_id, digest, is_page, url, payload, refers_to in zip(*(column for column in batch.columns)):
                shard, page_id, digest = shard.as_py(), page_id.as_py(), digest.as_py()
                if not is_page.as_py():
                    refers = page_id, digest, refers_to.as_py()
                    continue
                if writer is None or writer.shard != shard:
                    if writer is not None:
                        yield file_rows(writer.close())
                    writer = ShardWriter(folder, shard, date, file_bytes)
                earlier = refers[2] if digest is not None and refers[:2] == (page_id, digest) else None
                writer.write(record(page_id, url.as_py(), payload.as_py(), earlier, date))
        yield file_rows(writer.close() if writer else [])
    return work


def rename_batches(folder: str):
    """Gives files their final names; a repeated task finds them renamed already."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if files.get_file_info(f"{path}/{temporary}").type == fs.FileType.File:
                    files.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch
    return work


def shard_of(pages: DataFrame, page_id: Column, shard_bytes: int) -> tuple[DataFrame, Column]:
    """Shards of equal bytes as a table of at most ``BLOCKS`` ranges of ids, and the range of a row."""
    low, high = pages.agg(F.min(page_id), F.max(page_id)).first()
    width = ((high or 0) - (low or 0)) // BLOCKS + 1
    block = F.floor((page_id - F.lit(low or 0)) / F.lit(width)).cast("bigint")
    weights = pages.groupBy(block.alias("block")).agg(F.sum(F.octet_length("payload") + 500).alias("bytes"))
    before = F.coalesce(F.sum("bytes").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return weights.select("block", F.floor(before / shard_bytes).cast("int").alias("shard")), block


def write_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                shard_bytes: int = 32 << 20, file_bytes: int = 2 << 20, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archives every page and returns the manifest: ``name``, ``records`` and ``bytes`` of each file.

    ``folder`` must be one that all executors share. Of pages with equal payloads
    of at least 1,000 bytes, the one with the largest id is stored, the others
    refer to it. A null payload is empty, a null url is replaced by the record's
    name; rows that repeat an id are all written. An empty table writes no file.
    """
    payload = F.coalesce(pages[payload_col].cast("string"), F.lit("")).cast("binary")
    rows = pages.select(pages[id_col].cast("bigint").alias("page_id"), pages[url_col].cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= LEAST_REVISIT, F.sha2("payload", 256)))
    digests = rows.filter("digest is not null").select("page_id", "digest")
    digests = stored(digests, "payload-digests")
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = digests.join(small_side(stored(kept, "payloads")), "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    shards, block = shard_of(rows, F.col("page_id"), shard_bytes)
    both = rows.select("page_id", "digest", F.lit(True).alias("is_page"), "url", "payload", F.lit(None).cast("bigint").alias("refers_to")).union(
        revisits.select("page_id", "digest", F.lit(False), F.lit(None), F.lit(None), "refers_to"))
    shards = F.broadcast(stored(shards, "shards")).withColumnRenamed("block", "of_block")
    dealt = both.join(shards, block.eqNullSafe(F.col("of_block"))).select("shard", *both.columns)
    ordered = dealt.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", "is_page", "url", "payload")
    written = stored(ordered.mapInArrow(write_batches(folder, date, file_bytes), FILES), "written-files")
    return stored(written.mapInArrow(rename_batches(folder), FILES).drop("temporary"), "manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one at a time."""
    with gzip.open(stream) as data:
        while version := data.readline():
            if version.strip():
                headers = {}
                while line := data.readline().rstrip(b"\r\n"):
                    name, _, value = line.decode().partition(":")
                    headers[name.lower()] = value.strip()
                yield headers, data.read(int(headers["content-length"]))


def read_batches(folder: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for headers, block in records(stream):
                        if headers["warc-type"] in ("response", "revisit"):
                            rows.append(read_record(headers, block))
                        if len(rows) == 1000:
                            yield page_rows(rows)
                            rows = []
                yield page_rows(rows)
    return work


def read_record(headers: dict[str, str], block: bytes) -> tuple:
    """Page, size and digest of the payload, kind and reference; a stored payload is checked against its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, page_id = headers["warc-payload-digest"], page_of(headers["warc-record-id"])
    if headers["warc-type"] == "response" and (len(payload) != size or base32_sha1(payload) != digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
    return page_id, size, base64.b32decode(digest.removeprefix("sha1:")).hex(), headers["warc-type"], page_of(headers.get("warc-refers-to"))


PAGES = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def page_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                      names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_pages(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """One row per archived page, read from the files that ``manifest`` names, up to ``READERS`` tasks at once."""
    # A stated number of partitions is kept, however short the list of names is.
    names = manifest.select("name").repartition(max(1, min(manifest.count(), READERS)))
    return names.mapInArrow(read_batches(folder), PAGES)
