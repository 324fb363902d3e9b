"""Tokenised documents as checksummed binary records, with an index for shuffled reads.

A record is framed as length (8 bytes), masked checksum of the length (4 bytes),
payload, masked checksum of the payload (4 bytes), all little-endian.  The
payload is one flag byte (1 if the document has an id), the id (8 bytes), and the
token ids as 2- or 4-byte unsigned integers, as the vocabulary needs; a second
byte after the flag names that width.  Checksums are CRC-32, rotated and shifted
so that a checksum stored inside a payload does not check itself.

The index is a Parquet table in ``index/`` that gives each record's file, offset
and length.  Only records in the index count: it is committed after the files.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerlens.llm.task_files import new_file, open_folder

MASK = 0xA282EAD8
INDEX = "part int, file string, offset long, length long, n_tokens long"
#: Two white-space characters in a row; only Unicode's white space is meant.
SPACE_RUN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]")
#: White space that is neither a blank nor a line break, and runs of those two.
OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
RUNS = ["  ", " \n", "\n ", "\n\n"]


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload,
                     struct.pack("<I", masked(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; raises ValueError if a checksum fails."""
    length, check = struct.unpack_from("<QI", record)
    if check != masked(record[:8]) or length + 16 != len(record):
        raise ValueError("record length is damaged")
    payload = record[12:-4]
    if struct.unpack("<I", record[-4:])[0] != masked(payload):
        raise ValueError("record payload is damaged")
    return payload


def single_spaced(text: str) -> bool:
    """Whether single white-space characters part the words of ``text`` and none is around them."""
    return not (text[:1].isspace() or text[-1:].isspace() or any(run in text for run in RUNS)
                or any(c in text for c in OTHER_SPACE) and SPACE_RUN.search(text))


class SegmentEncoder(dict):
    """Encode texts through the tokenizer, remembering what each word encodes to.

    A byte-level tokenizer never joins a word with the white space after it, so a
    text whose words are parted by single characters encodes to the ids of its
    segments in turn: a word with the blank or newline before it.  Other texts are
    encoded whole.  The memory holds up to ``remember`` characters, with a hundred more
    counted for each word.  It is emptied when full; that costs time only.
    """

    def __init__(self, tokenizer_file: str, end_id: int, remember: int = 100 << 20):
        super().__init__()
        self.held = 0
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end, self.remember = np.uint32(end_id).tobytes(), remember
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, segment: str) -> bytes:
        """Keys are words as split at blanks, so the blank before them is put back."""
        self.held += len(segment) + 100
        if self.held > self.remember:
            self.clear()
            self.held = len(segment) + 100
        ids = self[segment] = self.whole(segment if segment[:1] == "\n" else " " + segment)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text and the end id."""
        if not single_spaced(text):
            return np.frombuffer(self.whole(text) + self.end, "<u4")
        first, *rest = text.replace("\n", " \n").split(" ")
        return np.frombuffer(b"".join([self.whole(first), *map(self.__getitem__, rest), self.end]), "<u4")


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str, end_id: int) -> SegmentEncoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    return SegmentEncoder(tokenizer_file, end_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files under ``folder`` in doc_id order.

    Whole texts are encoded and closed with ``end_id``; null texts are empty and
    null ids come first.  Returns the index.  ``folder`` must be new and
    reachable from every executor.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = worker_encoder(tokenizer_file, end_id), TaskContext.get().partitionId(), 0
        kind = np.dtype(f"<u{encoder.width}")
        with new_file(folder, ".tokens") as (name, stream):
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = encoder.encode(text.as_py() or "")
                    record = frame(struct.pack("<BBq", doc_id is not None, encoder.width, doc_id or 0)
                                   + ids.astype(kind).tobytes())
                    stream.write(record)
                    rows.append((part, name, at, len(record), len(ids)))
                    at += len(record)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (
                            pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                        ["part", "file", "offset", "length", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names: part, offset, doc_id, ids.

    Any subset or order of the index will do; records are fetched file by file.
    A record that fails a checksum raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, source = None, None
        for batch in batches:
            docs, ids = [], []
            for file, offset, length in zip(*(batch[c].to_pylist()
                                              for c in ("file", "offset", "length"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                source.seek(offset)
                payload = unframe(source.read(length))
                known, width, doc_id = struct.unpack_from("<BBq", payload)
                docs.append(doc_id if known else None)
                ids.append(np.frombuffer(payload, f"<u{width}", offset=10).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["part"], batch["offset"], pa.array(docs, pa.int64()),
                 pa.array(ids, pa.binary())], ["part", "offset", "doc_id", "ids"])

    return index.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(
        read, "part int, offset long, doc_id long, ids binary")
