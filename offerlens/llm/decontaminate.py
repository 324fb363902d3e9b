"""Find documents that contain benchmark passages, whole or reordered.

Greedy string tiling: wherever document and passage share a run of at least
``min_match`` words, the longest run is marked first in both, then the longest
among what is left, until nothing long enough remains.  The share of the passage
that ends up marked is its coverage.  Runs may come in any order, so a passage
whose sentences were shuffled is covered as well.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Multiplier of the running hash over word numbers, modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
TOKEN = re.compile(r"\w+")


def tokens(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return TOKEN.findall((text or "").lower())


def running_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``width`` ids."""
    total = np.zeros(max(len(ids) - width + 1, 0), np.uint64)
    for k in range(width):
        total = total * BASE + ids[k:k + len(total)].astype(np.uint64)
    return total


def tile(passage: np.ndarray, text: np.ndarray, seeds: list[tuple[int, int]], width: int) -> int:
    """Number of passage words covered by greedy tiling from seed matches (place in each)."""
    runs: list[tuple[int, int, int]] = []
    for shift, at in sorted((t - p, p) for p, t in seeds):
        if runs and runs[-1][1] == shift and at <= runs[-1][2] + runs[-1][0] - width + 1:
            runs[-1] = (at + width - runs[-1][2], shift, runs[-1][2])
        else:
            runs.append((width, shift, at))
    heap = [(-size, at, at + shift) for size, shift, at in runs]
    heapq.heapify(heap)
    used_p, used_t = np.zeros(len(passage), bool), np.zeros(len(text), bool)
    while heap:
        size, p, t = heapq.heappop(heap)
        taken = used_p[p:p - size] | used_t[t:t - size]
        if not taken.any():
            used_p[p:p - size] = used_t[t:t - size] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[1], taken, [1]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= width:
                heapq.heappush(heap, (a - b, p + a, t + a))
    return int(used_p.sum())


class PassageIndex:
    """Benchmark passages by the hash of every window of ``width`` words."""

    def __init__(self, passages: list[tuple[int, str]], width: int):
        self.width, self.number = width, {}
        self.items = [(i, words) for i, t in passages if len(words := tokens(t)) >= width]
        self.ids = [np.array([self.number.setdefault(w, len(self.number) + 1) for w in words])
                    for _, words in self.items]
        hashes = [running_hashes(ids, width) for ids in self.ids]
        order = np.argsort(found := np.concatenate([*hashes, np.zeros(0, np.uint64)]), kind="stable")
        self.hashes = found[order]
        self.where = np.array([(k, p) for k, h in enumerate(hashes) for p in range(len(h))],
                              np.int64).reshape(-1, 2)[order]

    def hits(self, texts: pa.Array, min_coverage: float) -> list[tuple[int, int, int, int]]:
        """Per text that covers enough of a passage: text's place, item, words covered, words."""
        return [(at + place, *found) for at in range(0, len(texts), 256)
                for place, *found in self.coverage(texts.slice(at, 256).to_pylist())
                if found[1] >= min_coverage * found[2]]

    def coverage(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int]]:
        """Per text and passage sharing a window: text's place, item, words covered, words."""
        get, ids, ends = self.number.get, [], []
        for text in texts:
            ids += [get(w, 0) for w in tokens(text)]
            ids += [0] * self.width  # no window spans two texts
            ends.append(len(ids))
        ids, starts = np.array(ids, np.int64), np.array([0, *ends[:-1]])
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        places = np.flatnonzero(known[self.width:] - known[:-self.width] == self.width)
        hashes = np.zeros(len(places), np.uint64)
        for k in range(self.width):
            hashes = hashes * BASE + ids[places + k].astype(np.uint64)
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        shared: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for k in np.flatnonzero(high > low):
            place = int(places[k])
            doc = int(np.searchsorted(starts, place, "right")) - 1
            for item, p in self.where[low[k]:high[k]].tolist():
                if (self.ids[item][p:p + self.width] == ids[place:place + self.width]).all():
                    shared.setdefault((doc, item), []).append((p, place - int(starts[doc])))
        for (doc, item), seeds in shared.items():
            text = ids[starts[doc]:ends[doc]]
            covered = tile(self.ids[item], text, seeds, self.width)
            yield doc, self.items[item][0], covered, len(self.ids[item])


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's passages in blocks of about ``block_bytes`` of text."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        yield [(r["item_id"], r["text"]) for r in part.collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, min_match: int = 5,
                  min_coverage: float = 0.8, block_bytes: int = 16 << 20) -> DataFrame:
    """Documents that cover at least ``min_coverage`` of a benchmark passage.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  Returns doc_id, item_id, covered_words, item_words and coverage, one
    row for each pair and row of ``docs``.  Null and empty texts match nothing, and
    neither do passages of fewer than ``min_match`` words.  Each block of the
    benchmark is compared with all documents.
    """
    def matcher(passages: list[tuple[int, str]]):
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(passages, min_match)
            for batch in batches:
                hits = index.hits(batch["text"], min_coverage)
                if hits:
                    places, item, covered, words = (pa.array(c, pa.int64()) for c in zip(*hits))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(places), item, covered, words],
                        ["doc_id", "item_id", "covered_words", "item_words"])
        return match

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = [texts.mapInArrow(matcher(passages),
                              "doc_id long, item_id long, covered_words long, item_words long")
             for passages in _blocks(benchmark, block_bytes)]
    return reduce(DataFrame.unionByName, found).withColumn(
        "coverage", F.col("covered_words") / F.col("item_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5,
                      min_coverage: float = 0.8, block_bytes: int = 16 << 20) -> DataFrame:
    """Keep the rows of ``docs`` that ``find_passages`` would not return, with all columns."""
    def filterer(passages: list[tuple[int, str]]):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(passages, min_match)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[hit[0] for hit in index.hits(batch["text"], min_coverage)]] = False
                yield batch.filter(pa.array(clean))
        return keep

    for passages in _blocks(benchmark, block_bytes):
        docs = docs.mapInArrow(filterer(passages), docs.schema)
    return docs
