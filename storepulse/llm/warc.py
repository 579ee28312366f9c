"""Writes pages as WARC archives and reads archives in parallel byte ranges.

Every record is a gzip member of its own. A reading task gets a range of
bytes, looks for gzip's magic number, and takes a candidate only if it
decompresses to a WARC header. It owns the records that start inside its
range and reads past the end for the last one, so each record is read once
whatever the ranges.

Pages with equal payloads are written once: the one with the largest id is a
response, the others are revisits that refer to it. A null page is an empty
payload; a null id is written as an empty one and read back as null; rows
with equal ids are each written. Archives go to a folder that all executors
reach, under names of their own, and only those of successful tasks are in
the list that the writer returns.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from storepulse.session import materialize

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30   # an archive is closed once it is larger
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 18
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def _member(record_type: str, page: str, uri: str | None, digest: str, size: int, payload: bytes, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    uri = re.sub(r"[\s\x00-\x1f]", lambda m: "%%%02X" % ord(m[0]), uri or f"urn:page:{page}")
    lines = [
        "WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <urn:page:{page}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        f"Content-Length: {len(http) + len(payload)}",
    ]
    gzip = zlib.compressobj(3, zlib.DEFLATED, 31)
    return b"".join([gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + http), gzip.compress(payload),
                     gzip.compress(b"\r\n\r\n"), gzip.flush()])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write every page to archives in ``folder``; returns their ``path`` and ``bytes``."""
    payload = F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    keepers = (pages.where(F.length("payload") >= min_revisit_bytes).groupBy(F.col("digest").alias("same"))
               .agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    records = pages.join(keepers, (F.col("digest") == F.col("same")) & (F.length("payload") >= min_revisit_bytes), "left")
    records = records.select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"), "url", "digest",
        F.length("payload").cast("long").alias("size"),
        F.when(F.col("keeper") != F.col("id"), F.col("keeper").cast("string")).alias("refers_to"),
        F.when(F.col("keeper").isNull() | F.col("id").isNull() | (F.col("keeper") == F.col("id")), F.col("payload")).alias("payload"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        path, out, done = "", None, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path = f"{top}/pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(path, compression=None)
                out.write(_member("revisit" if row["refers_to"] is not None else "response", row["page"], row["url"],
                                  row["digest"], row["size"], row["payload"] or b"", row["refers_to"]))
                if out.tell() > ARCHIVE_BYTES:
                    done.append((path, out.tell()))
                    out = out.close()
        if out is not None:
            done.append((path, out.tell()))
            out.close()
        if done:
            names, sizes = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array([n.rpartition("/")[2] for n in names]), pa.array(sizes, pa.int64())],
                                             names=["name", "bytes"])

    written = materialize(records.mapInArrow(write, "name string, bytes long"), "archives")
    return written.select(F.concat(F.lit(folder.rstrip("/") + "/"), "name").alias("path"), "bytes")


class ArchiveRange:
    """The records of one archive that start in a range of its bytes."""

    def __init__(self, file, start: int, stop: int):
        self.file, self.at, self.stop = file, start, stop
        self.size = file.size()

    def _read(self, at: int, size: int = READ_BYTES) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _candidate(self, at: int) -> int | None:
        """Where gzip's magic number next stands, at ``at`` or later in the range."""
        while at < self.stop:
            data = self._read(at, min(READ_BYTES, self.stop - at) + len(MAGIC) - 1)
            found = data.find(MAGIC)
            if found >= 0:
                return at + found
            at += max(1, len(data) - len(MAGIC) + 1)
        return None

    def _member(self, at: int) -> tuple[bytes, int] | None:
        """A WARC record's bytes and where its gzip member ends; None if there is none at ``at``."""
        gzip, parts = zlib.decompressobj(31), []
        while not gzip.eof:
            data = self._read(at)
            if not data:
                return None
            at += len(data)
            try:
                parts.append(gzip.decompress(data))
            except zlib.error:
                return None
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
        return b"".join(parts), at - len(gzip.unused_data)

    def __iter__(self) -> Iterator[bytes]:
        while (at := self._candidate(self.at)) is not None:
            found = self._member(at)
            if found:
                yield found[0]
            self.at = found[1] if found else at + 1


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORD`` from a record's bytes."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[:int(fields.get("content-length", len(block)))]
    kind, payload, size = fields.get("warc-type"), block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size = int(length[1]) if length else None
    if kind == "revisit":
        payload = None
    digest = re.fullmatch(r"sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", ""))
    plain = lambda name: fields[name].strip("<>") if name in fields else None
    return (kind, plain("warc-record-id"), fields.get("warc-target-uri"), plain("warc-refers-to"),
            base64.b32decode(digest[1]).hex() if digest else None, size if payload is None else len(payload), payload)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives listed by ``path`` and ``bytes``."""
    ranges = files.where("bytes > 0").select("path", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    names = [x.split()[0] for x in RECORD.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]] for x in RECORD.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(one["path"])
                with store.open_input_file(path) as file:
                    held, size = [], 0
                    for record in ArchiveRange(file, one["start"], min(one["bytes"], one["start"] + split_bytes)):
                        held.append(parse_record(record))
                        size += len(record)
                        if size > READ_BYTES * 16:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    # The rows are tiny but their work isn't: a fixed number of tasks keeps Spark from merging them.
    tasks = files.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return ranges.repartition(int(tasks), "path", "start").mapInArrow(read, RECORD)


def archive_round_trip(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                       html_col: str = "html") -> DataFrame:
    """Write ``pages`` to ``folder`` and read them back: id, payload size and digest, record type, and what a revisit refers to."""
    id_type = pages.schema[id_col].dataType
    number = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("")).cast(id_type)
    return read_archives(write_archives(pages, folder, id_col, url_col, html_col)).select(
        number("record_id").alias(id_col), "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"))
