"""Which tokens of two tokenizers cover the same text, and how often each pair meets.

Both sides spell the same bytes: a blank and the text.  ``pandas.merge_asof``,
keyed by document, finds for each token start the token of the other side that
covers it; both directions together give all overlaps.  Where two overlapping
tokens end at one byte a group ends, and all tokens of a group are linked.

Links are told apart by their pair of ids.  In how many documents a pair is linked
is counted per block of documents first, then over all blocks, so a pair that is in
every document is sent once per block.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerlens.llm.packing import cut_by, gathered, pack, unpack
from offerlens.llm.tables import stored
from offerlens.llm.token_files import single_spaced

#: Bytes of text that are aligned at once, how many such pieces make a block, and pairs that one task counts.
PIECE, PIECES, COUNTED = 1 << 20, 8, 1 << 22
#: Characters of words whose ids a worker remembers, with about a hundred bytes for each word.
REMEMBERED = 48 << 20
ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs binary, times binary")


class Words(dict):
    """What each word encodes to, as 4-byte numbers; emptied when full, which costs time only."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode, self.held = encode, 0

    def __missing__(self, word: str) -> bytes:
        self.held += len(word) + 100
        if self.held > REMEMBERED:
            self.clear()
            self.held = len(word) + 100
        ids = self[word] = array("I", self.encode(word)).tobytes()
        return ids


class Side:
    """One tokenizer: ``encode`` gives the ids of a blank and a text, ``spelled`` the bytes of each id.

    ``after_break`` encodes a word that starts with a line break and has no blank before it.
    """

    def __init__(self, encode: Callable[[str], list[int]], after_break: Callable[[str], list[int]],
                 spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.words = Words(lambda word: (after_break if word[:1] == "\n" else encode)(word))
        self.bytes = pa.array(spelled, pa.large_binary())
        self.sizes = np.array([len(s) for s in spelled], np.int64)
        # each id in decimals, with what may follow it
        self.told = pa.array([f"{k}{mark}" for k in range(len(spelled)) for mark in (",", "|", ";", "")],
                             pa.large_binary())


def encode_all(texts: list[str], sides: tuple[Side, Side]) -> list[list[bytes]]:
    """Token ids of a blank and each text, for both sides.

    No token reaches over a single blank or line break into the next word, so
    words are encoded once and remembered; other texts are encoded whole.
    """
    result = [], []
    for text in texts:
        words = text.replace("\n", " \n").split(" ") if text and single_spaced(text) else None
        for side, ids in zip(sides, result):
            ids.append(b"".join(map(side.words.__getitem__, words)) if words
                       else array("I", side.encode(text)).tobytes() if text else b"")
    return result


def byte_level_side(file: str) -> Side:
    """A byte-level tokenizer from a ``tokenizers`` file; strings of special tokens are plain text."""
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    # bytes that print stand for themselves, the others for the characters from 256 on
    own = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in own]
    byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}
    spelled = [bytes(byte[c] for c in tokenizer.id_to_token(k) if c in byte) for k in range(tokenizer.get_vocab_size())]
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return Side(lambda text: encode(" " + text), encode, spelled)


def piece_side(file: str) -> Side:
    """A ``sentencepiece`` model, which puts the blank before a text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    blank = model.piece_to_id("▁")
    spell = lambda k: bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k) \
        else model.id_to_piece(k).replace("▁", " ").encode()

    def after_break(word: str) -> list[int]:
        ids = model.encode(word)
        return ids[ids[:1] == [blank]:]

    return Side(model.encode, after_break, [spell(k) for k in range(model.vocab_size())])


@lru_cache(maxsize=1)
def worker_sides(a_file: str, b_file: str) -> tuple[Side, Side]:
    """Both sides, kept for all tasks that a Python worker runs in turn."""
    return byte_level_side(a_file), piece_side(b_file)


def _tokens(side: Side, texts: list[str], encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts end to end, how many each text has, and which texts they spell."""
    ids, counts = np.frombuffer(b"".join(encoded), np.uint32), np.array([len(e) // 4 for e in encoded], np.int64)
    _, _, data = side.bytes.take(pa.array(ids)).buffers() if len(ids) else (None, None, b"")
    ends = np.append(0, np.cumsum(side.sizes[ids]))[np.cumsum(counts)]
    spelled = memoryview(data).cast("B")
    same = [bool(t) and spelled[a:b] == (" " + t).encode() for t, a, b in zip(texts, np.append(0, ends), ends)]
    return ids, counts, np.array(same, bool)


def _groups(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Whether each token of ``a`` and of ``b`` (doc, start, end, token) is the last of its group."""
    ours = a.rename(columns={"end": "a_end", "token": "a"})
    theirs = b.rename(columns={"end": "b_end", "token": "b"})
    overlaps = pd.concat([pd.merge_asof(ours, theirs, on="start", by="doc"),
                          pd.merge_asof(theirs, ours, on="start", by="doc")])
    met = overlaps[overlaps["a_end"] == overlaps["b_end"]]
    last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last[0][met["a"].to_numpy()] = True
    last[1][met["b"].to_numpy()] = True
    return last


def _kinds(group: np.ndarray, ids: np.ndarray, groups: int) -> tuple[np.ndarray, ...]:
    """Distinct ids in every group: group, id, how often, and how many each group has."""
    both, times = np.unique(group << 32 | ids.astype(np.int64), return_counts=True)
    return both >> 32, both & 0xFFFFFFFF, times, np.bincount(both >> 32, minlength=groups)


def align_texts(texts: list[str], a: Side, b: Side) -> dict[str, pa.Array | np.ndarray]:
    """Align every text; columns as in ``align``, one entry per text."""
    (a_ids, n_a, a_same), (b_ids, n_b, b_same) = (
        _tokens(side, texts, encoded) for side, encoded in zip((a, b), encode_all(texts, (a, b))))
    known = a_same & b_same
    a_ids, b_ids = a_ids[np.repeat(known, n_a)], b_ids[np.repeat(known, n_b)]
    n_a, n_b = n_a * known, n_b * known
    frames = []
    for side, ids, counts in ((a, a_ids, n_a), (b, b_ids, n_b)):
        ends = np.cumsum(side.sizes[ids])  # both sides spell the same bytes, so their places agree
        frames.append(pd.DataFrame({"doc": np.repeat(np.arange(len(texts)), counts), "start": ends - side.sizes[ids],
                                    "end": ends, "token": np.arange(len(ids))}))
    a_last, b_last = _groups(*frames)
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    doc = frames[0]["doc"].to_numpy()[a_last]  # of every group
    per_doc = lambda values: np.bincount(doc, values, len(texts)).astype(np.int64)
    groups = len(doc)
    a_size, b_size = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)

    # each group in decimals: its tokens on one side, then those on the other
    text_end = np.zeros(len(b_ids), bool)
    text_end[np.cumsum(n_b)[n_b > 0] - 1] = True
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[np.arange(len(a_ids)) + (np.cumsum(b_size) - b_size)[a_group]] = a_ids * 4 + a_last
    order[np.arange(len(b_ids)) + np.cumsum(a_size)[b_group]] = len(a.told) + b_ids * 4 + 2 * b_last + text_end
    told = pa.chunked_array([a.told, b.told]).combine_chunks().take(pa.array(order))
    at = np.frombuffer(told.buffers()[1], np.int64)[:len(order) + 1][np.append(0, np.cumsum(n_a + n_b))]

    # every pair of ids in a group, and how many pairs of tokens that stands for
    a_of, a_kind, a_times, _ = _kinds(a_group, a_ids, groups)
    _, b_kind, b_times, b_kinds = _kinds(b_group, b_ids, groups)
    size = b_kinds[a_of]
    place = np.arange(size.sum()) + np.repeat((np.cumsum(b_kinds) - b_kinds)[a_of] - np.cumsum(size) + size, size)
    pair = np.repeat(a_kind, size) * len(b.spelled) + b_kind[place]
    links = np.repeat(a_times, size) * b_times[place]
    order = np.lexsort((pair, doc[np.repeat(a_of, size)]))
    pair, links, of = pair[order], links[order], doc[np.repeat(a_of, size)][order]
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (of[1:] != of[:-1]))[:len(pair)])
    links = np.add.reduceat(links, first) if len(first) else links
    cuts = np.searchsorted(of[first], np.arange(1, len(texts)))
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": per_doc(np.ones(groups)), "n_links": per_doc(a_size * b_size),
        "groups": pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at.astype(np.int64).tobytes()),
                                                   told.buffers()[2] or pa.py_buffer(b"")).cast(pa.string()),
        "pairs": [pack(np.diff(x, prepend=0), "<u8") for x in np.split(pair[first], cuts)],
        "times": [pack(x, "<u4") for x in np.split(links, cuts)]}


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every text in ``docs`` (doc_id, text).

    ``a_file`` is a byte-level tokenizer, ``b_file`` a ``sentencepiece`` model.  Returns
    a row per document: doc_id, n_a, n_b, n_groups, n_links (pairs of tokens that share
    a group), and groups as ``a1,a2|b1;a3|b2,b3`` in text order; block, pairs and times
    are for ``count_links``.  A text that is null, empty, or not spelled exactly by both
    sides has no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, first = worker_sides(a_file, b_file), TaskContext.get().partitionId() << 32
        for k, table in enumerate(gathered(batches, PIECE)):
            found = align_texts([t or "" for t in table["text"].to_pylist()], *sides)
            yield from pa.table({"block": np.full(len(table), first + k // PIECES), "doc_id": table["doc_id"]}
                                | found).to_batches()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def _pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of all documents in a block end to end, and how many each document has."""
    pairs = [np.cumsum(unpack(p.as_py(), "<u8").astype(np.int64)) for p in table["pairs"]]
    return np.concatenate(pairs), np.array([len(p) for p in pairs], np.int64)


def count_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """Weigh the links of ``aligned``, a stored result of ``align``, by how common their pair is.

    A pair's count is the number of documents that have it linked.  Adds n_best, the
    links whose count is the highest of their first id, ties included, and count_sum, the
    sum of counts over all links.  ``b_size`` is the size of the second vocabulary.
    """
    blocks, entries = aligned.agg(F.count_distinct("block"), F.coalesce(F.sum(F.least("n_links", "n_a")), F.lit(0))).first()
    parts, blocks = entries // COUNTED + 16, max(blocks, 1)

    def distinct(table: pa.Table) -> tuple[np.ndarray, ...]:
        """Pairs of a block by part, each one's place in pair order, and in how many documents it is."""
        pairs, docs = np.unique(_pairs(table)[0], return_counts=True)
        order = np.argsort(pairs % parts, kind="stable")
        return pairs[order], order, docs[order]

    def gather(table: pa.Table) -> pa.Table:
        pairs, _, docs = distinct(table)
        part, pairs, docs = cut_by(pairs % parts, pairs, docs)
        return pa.table({"block": np.full(len(part), table["block"][0].as_py()), "part": part,
                         "pairs": pa.array([pack(np.diff(x, prepend=0), "<u8") for x in pairs], pa.binary()),
                         "docs": pa.array([pack(x, "<u4") for x in docs], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        pairs, sizes = _pairs(table)
        kinds, place = np.unique(pairs, return_inverse=True)
        sums = np.bincount(place, np.concatenate([unpack(x.as_py(), "<u4") for x in table["docs"]])).astype(np.int64)
        ids, first = np.unique(kinds // b_size, return_index=True)
        highest = np.maximum.reduceat(sums, first) if len(first) else sums
        nothing = [None] * (len(table) - 1)  # the part's highest counts are told with its first row
        return pa.table({
            "block": table["block"], "part": table["part"],
            "counts": pa.array([pack(x, "<u8") for x in np.split(sums[place], np.cumsum(sizes)[:-1])], pa.binary()),
            "highest": pa.array([[{"id": i, "n": n} for i, n in zip(ids.tolist(), highest.tolist())], *nothing],
                                pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())])))})

    spread = lambda df: df.repartition(blocks, "block").groupBy("block")
    counts = stored(spread(aligned.select("block", "pairs")).applyInArrow(
        gather, "block long, part int, pairs binary, docs binary").groupBy("part").applyInArrow(
        total, "block long, part int, counts binary, highest array<struct<id:bigint,n:bigint>>"), "pair-counts")
    # at most one row per id of the first vocabulary
    best = dict(counts.select(F.inline("highest")).groupBy("id").agg(F.max("n")).collect())
    highest = np.zeros(max(best, default=0) + 1, np.int64)
    highest[list(best)] = list(best.values())
    others = [c for c in aligned.columns if c not in ("block", "pairs", "times")]

    def weigh(table: pa.Table, told: pa.Table) -> pa.Table:
        pairs, sizes = _pairs(table)
        kinds, order, _ = distinct(table)
        counts = np.empty(len(kinds), np.int64)
        counts[order] = np.concatenate([np.empty(0, np.int64), *(
            unpack(x.as_py(), "<u8").astype(np.int64) for x in told.sort_by("part")["counts"])])
        counts = counts[np.unique(pairs, return_inverse=True)[1]]
        times = np.concatenate([unpack(x.as_py(), "<u4") for x in table["times"]]).astype(np.int64)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        sums = lambda values: np.bincount(doc, values, len(sizes)).astype(np.int64)
        return table.select(others).append_column("n_best", pa.array(sums(times * (counts == highest[pairs // b_size])))) \
            .append_column("count_sum", pa.array(sums(times * counts)))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in others)
    return spread(aligned).cogroup(spread(counts.select("block", "part", "counts"))).applyInArrow(
        weigh, f"{fields}, n_best long, count_sum long")
