"""Web archives: write pages as WARC records and read archives back, damaged ones too.

Each record is a gzip member of its own.  The reader checks every member and
every block digest.  Where a check fails it searches for the next member or
version line that holds a whole record, goes on from there, and reports the
bytes between as a gap, so one damaged stretch costs only the records in it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.task_files import new_file, open_folder
from offerlens.llm.tables import stored

VERSION, GZIP = b"WARC/1.", b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
END = b"\r\n\r\n"
REQUIRED = {"warc-type", "warc-record-id", "warc-date", "content-length"}
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
STEP = 1 << 20
WRITTEN = "file string, records long"
READ = ("file string, start long, end long, error string, record_type string, record_id string, "
        "target_uri string, refers_to string, payload_digest string, payload_bytes long, "
        "payload binary")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, record_id: str, uri: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record; a revisit names the payload it repeats and does not hold it."""
    block = HTTP + (payload if kind == "response" else b"")
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": re.sub(r"\s", "%20", uri), "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "X-Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = \
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; returns file and records.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest page_id is a response and the others revisit it.  Null html is an
    empty payload and a null url an empty one.  Rows that repeat the smallest
    page_id are responses too; pages without an id are revisits wherever their
    payload has a page with one.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    firsts = stored(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select(F.col("digest").alias("_digest"), "first"), "payloads")
    repeats = (F.col("first") != F.coalesce("page_id", F.lit(-1) - F.abs("first"))) & (
        F.octet_length("payload") >= min_revisit_bytes)
    told = rows.join(firsts, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", F.when(repeats, F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        with new_file(folder, ".warc.gz") as (name, stream):
            for batch in batches:
                for page, url, payload, first in zip(*(batch[c] for c in batch.schema.names)):
                    page, first = page.as_py(), first.as_py()
                    data = record("response" if first is None else "revisit", f"urn:page:{page}",
                                  url.as_py(), payload.as_py(),
                                  None if first is None else f"urn:page:{first}")
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    stream.write(packer.compress(data) + packer.flush())
                    written += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([written], pa.int64())})

    return stored(told.mapInArrow(write, WRITTEN), "archives")


class Damaged(Exception):
    """What is wrong with the bytes at a place in an archive."""


def parse_record(data: bytes) -> tuple[dict, int]:
    """The record at the start of ``data`` and its length, with digests checked."""
    head_end = data.find(END)
    if not data.startswith(VERSION) or head_end < 0:
        raise Damaged("no record header")
    lines = data[:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.keys() >= REQUIRED or not fields["content-length"].isdecimal():
        raise Damaged("record header is incomplete")
    size = int(fields["content-length"])
    begin = head_end + len(END)
    block = data[begin:begin + size]
    if len(block) < size:
        raise Damaged("record is cut off")
    told = fields.get("warc-block-digest", "")
    if told.startswith("sha1:") and told != f"sha1:{digest(block)}":
        raise Damaged("block digest differs")
    kind = fields.get("warc-type")
    payload = block.partition(END)[2] if "application/http" in fields.get("content-type", "") else block
    length, checked = len(payload), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        length, payload = int(fields.get("x-payload-length", -1)), None
    elif checked and checked != digest(payload):
        raise Damaged("payload digest differs")
    return {"record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"),
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": checked or (digest(payload) if payload is not None else None),
            "payload_bytes": length if length >= 0 else None, "payload": payload}, begin + size


class Archive:
    """Records and gaps of one file, read piece by piece."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.size = source, source.size()

    def read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def member(self, at: int) -> tuple[list[dict], int]:
        """All records of the gzip member at ``at`` and the member's end."""
        unpacker, parts, step = zlib.decompressobj(31), [], STEP >> 6
        while not unpacker.eof:
            piece, step = self.read(at, step), min(2 * step, STEP)
            if not piece:
                raise Damaged("compressed member is cut off")
            try:
                parts.append(unpacker.decompress(piece))
            except zlib.error as error:
                raise Damaged(str(error)) from None
            at += len(piece) - len(unpacker.unused_data)
        data, records = b"".join(parts), []
        while data:
            found, end = parse_record(data)
            records.append(found)
            data = data[end:].lstrip(b"\r\n")
        return records, at

    def plain(self, at: int) -> tuple[list[dict], int]:
        """The uncompressed record at ``at`` and its end."""
        size = STEP
        while True:
            data = self.read(at, size)
            try:
                found, end = parse_record(data)
                return [found], at + end + len(END) * (data[end:end + len(END)] == END)
            except Damaged as error:
                if len(data) < size or str(error) != "record is cut off":
                    raise
                size *= 4

    def next_start(self, at: int) -> int:
        """The next place from ``at`` on that looks like a member or a version line."""
        while at < self.size:
            piece = self.read(at, STEP)
            if found := START.search(piece):
                return at + found.start()
            at += max(1, len(piece) - len(VERSION) + 1)
        return self.size

    def rows(self) -> Iterator[dict]:
        """Records in file order, and a row with ``error`` for each gap between them."""
        at, gap = 0, None
        while at < self.size:
            try:
                begin = self.read(at, len(VERSION))
                if not begin.startswith((GZIP, VERSION)):
                    raise Damaged("no member or version line")
                records, end = (self.member if begin.startswith(GZIP) else self.plain)(at)
            except Damaged as error:
                gap = gap or (at, str(error))
                at = self.next_start(at + 1)
                continue
            if gap:
                yield {"start": gap[0], "end": at, "error": gap[1]}
                gap = None
            yield from ({"start": at, "end": end, **found} for found in records)
            at = end
        if gap:
            yield {"start": gap[0], "end": self.size, "error": gap[1]}


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archives in ``folder`` that ``files`` (file) names.

    Returns one row per record and one per gap.  A gap has its byte range and
    ``error``, the first failed check; its other columns are null.  A revisit has
    the digest and length of the payload it repeats, and no payload.  Without
    ``payloads`` that column is null for all.  An empty file has no rows.
    """
    names = [c.split()[0] for c in READ.split(", ")]
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(),
                                        "binary": pa.binary()}[c.split()[1]]) for c in READ.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for file in (f for batch in batches for f in batch["file"].to_pylist()):
            held, size = [], 0
            with store.open_input_file(f"{path}/{file}") as source:
                for row in Archive(source).rows():
                    size += len(row.get("payload") or b"")
                    held.append({"file": file, **row} | ({} if payloads else {"payload": None}))
                    if size > 16 * STEP or len(held) >= 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)

    # names are tiny and archives are not, so the number of tasks is given
    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(read, READ)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The names of all archives in ``folder``, for ``read_archives``."""
    return spark.read.format("binaryFile").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("file"))
