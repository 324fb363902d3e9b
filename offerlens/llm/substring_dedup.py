"""Remove passages that the corpus already holds earlier.

A window is a run of ``width`` words of one document.  Every word in a window
that also starts earlier, in a smaller doc_id or further up in the same document,
goes.  Most windows occur once, so a count-min sketch comes first:

1. Texts are written as blocks, each sorted by doc_id.  Every block counts its
   windows in a sketch of its own and sends the cells it used.
2. The sketches are added up cell by cell.  A sum never falls below the true
   count, so a window that repeats is never missed.  A block gets back one bit for
   each of its cells: counted once, or more often.
3. Only windows whose every cell was counted more often are named by 128 bits of
   their text and grouped exactly.  A block gets back which of them came earlier
   in another block.

The sketch has a fixed number of cells per window and is merged in segments, so
it grows with the corpus while no task holds more than one segment.  A window
that a third of all documents share is sent once per block, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.packing import cut_by, gathered, pack, unpack
from offerlens.llm.tables import stored
from offerlens.llm.task_files import new_file, open_folder
from offerlens.session import work_path

#: Bytes of text in a block.
BLOCK = 8 << 20
#: One multiplier for each row of the sketch.
ROWS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
CELLS_PER_WINDOW = 4
#: Cells of a row that one task adds up, and windows that one task groups exactly.
SEGMENT, GROUPED = 1 << 24, 1 << 22
STEP = 0xD6E8FEB86659FD93
NO_ID = np.iinfo(np.int64).min
INDEX = "block long, file string, offset long, length long, windows long"
ANSWERS = "block long, step int, part int, again binary"


def write_blocks(docs: DataFrame, folder: str, width: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) as blocks under ``folder``; returns where each one is."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, at = TaskContext.get().partitionId() << 32, 0
        with new_file(folder, ".blocks") as (name, stream):
            for table in gathered(batches, BLOCK):
                order = pc.sort_indices(table, [("doc_id", "ascending")], null_placement="at_start")
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema,
                                       options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(table.take(order).combine_chunks())
                data = sink.getvalue()
                stream.write(data)
                windows = sum(max(0, len((t.as_py() or b"").split()) - width + 1) for t in table["text"])
                yield pa.RecordBatch.from_pydict(
                    {"block": [block], "file": [name], "offset": [at], "length": [data.size],
                     "windows": [windows]})
                block, at = block + 1, at + data.size

    return stored(docs.mapInArrow(write, INDEX), "block-index")


class Block:
    """The words of one block end to end, and a hash of every window with the place it starts at."""

    def __init__(self, folder: str, row: dict, width: int):
        store, path = open_folder(folder)
        with store.open_input_file(f"{path}/{row['file']}") as source:
            source.seek(row["offset"])
            self.docs = pa.ipc.open_stream(source.read(row["length"])).read_all()
        self.width = width
        texts = [(t.as_py() or b"").split() for t in self.docs["text"]]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.words = list(chain.from_iterable(texts))
        coded = pa.array(self.words, pa.large_binary()).dictionary_encode()
        names = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
        starts = np.cumsum(self.sizes) - self.sizes
        counts = np.maximum(self.sizes - width + 1, 0)
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        self.hashes = _rolled(names[coded.indices.to_numpy()] if self.words else names, width)[self.at]

    def cells(self, row: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cells that the windows use in one row of the sketch, each window's among them, and counts."""
        return np.unique((self.hashes * ROWS[row]) >> np.uint64(64 - bits),
                         return_inverse=True, return_counts=True)

    def named(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first of each kind among ``windows``, by name: its place in them and 128 bits of its text."""
        text, at = b" ".join(self.words), self.at[windows]
        ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1) - 1
        starts = np.append(0, ends + 1)
        names = np.frombuffer(b"".join(
            xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(starts[at].tolist(), ends[at + self.width - 1].tolist())),
            ">u8").reshape(-1, 2).astype(np.uint64)
        order = np.lexsort((names[:, 1], names[:, 0]))  # stable: earlier windows stay first
        names = names[order]
        first = np.append(True, (names[1:] != names[:-1]).any(axis=1))[:len(names)]
        return order[first], names[first, 0], names[first, 1]


def _rolled(names: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on; near the end there are too few, which no window uses."""
    after = lambda values, k: np.append(values[k:], np.zeros(k, np.uint64))[:len(values)]
    total, done = np.zeros_like(names), 0
    part, size, factor = names, 1, STEP  # part is the hash of size words, factor is STEP to that power
    while done < width:
        if width & size:
            total = total * np.uint64(factor) + after(part, done)
            done += size
        part = part * np.uint64(factor) + after(part, size)
        size, factor = size * 2, factor * factor % (1 << 64)
    return total


def _merge(table: pa.Table) -> pa.Table:
    """Add up one segment of all blocks' sketches; tell each block which of its cells were counted twice."""
    cells = [np.cumsum(unpack(x.as_py(), "<u4")) for x in table["cells"]]
    total = np.zeros(SEGMENT, np.uint8)  # two stands for any larger count
    for own, counts in zip(cells, table["counts"]):
        total[own] = np.minimum(total[own] + unpack(counts.as_py(), "u1"), 2)
    return pa.table({"block": table["block"], "step": table["step"], "part": table["part"],
                     "again": pa.array([pack(total[own] > 1, "u1") for own in cells], pa.binary())})


def _earlier(table: pa.Table) -> pa.Table:
    """Group windows by name; tell each block which of its own another block holds earlier."""
    column = lambda name, kind: [unpack(x.as_py(), kind) for x in table[name]]
    high = column("high", "<u8")
    sizes = [len(x) for x in high]
    high, low, ids = np.concatenate(high), np.concatenate(column("low", "<u8")), np.concatenate(column("ids", "<i8"))
    block = np.repeat(table["block"].to_numpy(), sizes)
    order = np.lexsort((block, ids, low, high))
    again = np.empty(len(order), bool)
    again[order] = np.append(False, (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1]))
    return pa.table({"block": table["block"], "step": table["step"], "part": table["part"],
                     "again": pa.array([pack(x, "u1") for x in np.split(again, np.cumsum(sizes)[:-1])], pa.binary())})


def _answers(table: pa.Table, step: int) -> np.ndarray:
    """The answers to one step, all parts in order."""
    parts = table.filter(pc.equal(table["step"], step)).sort_by("part")["again"]
    return np.concatenate([np.empty(0, bool), *(unpack(x.as_py(), "u1").astype(bool) for x in parts)])


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) without the words that repeat an earlier window.

    Returns a row per document: doc_id, n_words, n_removed, and text, the words
    that stay with one blank between them.  Words are parted by ASCII white space
    and compared as written.  A null text has no words; null ids come first.
    Documents that share an id follow one another in an order that is not fixed,
    so one of several equal rows keeps its words.  Other columns are left out.
    """
    folder = work_path(docs.sparkSession, "text-blocks")
    index = write_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                     F.col("text").cast("binary").alias("text")), folder, width)
    blocks, windows = index.agg(F.count("*"), F.coalesce(F.sum("windows"), F.lit(0))).first()
    bits = max(ceil(log2(max(windows, 1) * CELLS_PER_WINDOW)), 10)
    exact, part_bits = len(ROWS), max(4, ceil(log2(max(windows, 1) / GROUPED)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            block = Block(folder, row, width)
            for step in range(len(ROWS)):
                cells, _, counts = block.cells(step, bits)
                parts, cells, counts = cut_by(cells // SEGMENT, cells % SEGMENT, np.minimum(counts, 2))
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(len(parts), row["block"]),
                    "step": np.full(len(parts), step, np.int32), "part": parts,
                    "cells": pa.array([pack(np.diff(x, prepend=np.uint64(0)), "<u4") for x in cells], pa.binary()),
                    "counts": pa.array([pack(x, "u1") for x in counts], pa.binary())})

    def suspects(block: Block, told: pa.Table) -> np.ndarray:
        """Windows whose every cell was counted more than once."""
        again = np.ones(len(block.at), bool)
        for step in range(len(ROWS)):
            again &= _answers(told, step)[block.cells(step, bits)[1]]
        return np.flatnonzero(again)

    def name(own: pa.Table, told: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        block = Block(folder, row, width)
        found = suspects(block, told)
        first, high, low = block.named(found)
        ids = pc.fill_null(block.docs["doc_id"], NO_ID).to_numpy()[block.doc[found[first]]]
        parts, *names = cut_by(high >> np.uint64(64 - part_bits), high, low, ids)
        return pa.table({
            "block": np.full(len(parts), row["block"]),
            "step": np.full(len(parts), exact, np.int32), "part": parts} | {
            key: pa.array([pack(x, kind) for x in values], pa.binary())
            for key, kind, values in zip(("high", "low", "ids"), ("<u8", "<u8", "<i8"), names)})

    def clean(own: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(folder, own.to_pylist()[0], width)
        found = suspects(block, told)
        first, _, _ = block.named(found)
        again = np.ones(len(found), bool)  # those that are not the first in their block are repeats
        again[first] = _answers(told, exact)
        edges, at = np.zeros(len(block.words) + 1, np.int64), block.at[found[again]]
        edges[at] += 1  # no two windows start or end at one place
        edges[at + width] -= 1
        stays = np.cumsum(edges)[:-1] == 0
        ends, kept = np.cumsum(block.sizes), np.append(0, np.cumsum(stays))
        starts = ends - block.sizes
        texts = [b" ".join(compress(block.words[a:b], stays[a:b])) for a, b in zip(starts, ends)]
        return pa.table({"doc_id": block.docs["doc_id"], "n_words": block.sizes,
                         "n_removed": block.sizes - kept[ends] + kept[starts],
                         "text": pa.array(texts, pa.binary()).cast(pa.string())})

    # the rows that name a block are tiny and its work is not, so their number of partitions is given
    spread = lambda df: df.repartition(max(blocks, 1), "block")
    sketches = spread(index).mapInArrow(count, "block long, step int, part int, cells binary, counts binary")
    once = stored(sketches.groupBy("step", "part").applyInArrow(_merge, ANSWERS), "sketch-answers")
    repeats = spread(index).groupBy("block").cogroup(spread(once).groupBy("block")).applyInArrow(
        name, "block long, step int, part int, high binary, low binary, ids binary")
    told = stored(once.unionByName(repeats.groupBy("part").applyInArrow(_earlier, ANSWERS)), "window-answers")
    return spread(index).groupBy("block").cogroup(spread(told).groupBy("block")).applyInArrow(
        clean, "doc_id long, n_words long, n_removed long, text string")
