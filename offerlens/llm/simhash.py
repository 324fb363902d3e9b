"""Near-duplicate groups from 64-bit SimHash fingerprints.

Documents are linked when their fingerprints differ in at most three bits, and
a group is everything reachable over such links.  The search is ball hashing
from both ends: each distinct fingerprint emits all variants with at most one
bit flipped in one half, the variants are shuffled together, and two
fingerprints whose variants meet, or meet up to one bit of the other half, are
within three bits.  Each half takes its turn as the flipped one, so no link is
missed.

Members of one meeting point are chained instead of paired, which keeps the
number of links linear in the number of fingerprints however large a group of
near copies is, and leaves the groups unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import stored

#: Differing bits up to which fingerprints link; the variant scheme is built for this radius.
MAX_DISTANCE = 3
SEED = 42
HALF = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)
#: No flip, then each single bit of a half.
FLIPS = np.concatenate([[0], 1 << np.arange(32)]).astype(np.uint64)
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half the shingle hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED)
                            for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])])
        hashes = np.frombuffer(digests, ">u8").astype("<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint long), one row per row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]],
                              np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per fingerprint and half: (meeting, member), that half with each flip beside the rest.

    ``meeting`` holds which half was flipped and its variant; ``member`` holds
    the other half and the flip, from which the fingerprint can be restored.
    """
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(prints), BLOCK):
            block = prints[at:at + BLOCK]
            for side in (0, 1):
                flipped, rest = (block >> HALF, block & LOW)[::1 if side == 0 else -1]
                meeting = (flipped[:, None] ^ FLIPS) | np.uint64(side << 32)
                member = (rest[:, None] << np.uint64(8)) | np.arange(33, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(meeting.ravel().view(np.int64)),
                     pa.array(member.ravel().view(np.int64))], ["meeting", "member"])


def _near(place: np.ndarray, rest: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
    """Link owners at one place whose ``rest`` is equal or one bit apart."""
    spot = (place.astype(np.uint64) << HALF) | rest
    order = np.argsort(spot, kind="stable")
    spot, owner = spot[order], owner[order]
    same = spot[1:] == spot[:-1]
    found = [np.stack([owner[:-1][same], owner[1:][same]])]
    first = np.concatenate([[True], ~same]) if len(spot) else np.zeros(0, bool)
    spot, owner = spot[first], owner[first]
    for flip in FLIPS[1:]:
        low = np.flatnonzero((spot & flip) == 0)
        at = np.minimum(np.searchsorted(spot, spot[low] | flip), len(spot) - 1)
        hit = spot[at] == (spot[low] | flip)
        found.append(np.stack([owner[low[hit]], owner[at[hit]]]))
    return found


def _links(meeting: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Links among the members of whole meeting points, sorted by ``meeting``; shape (2, n)."""
    new = np.concatenate([[True], meeting[1:] != meeting[:-1]])
    place = np.cumsum(new) - 1
    shared = np.bincount(place)[place] > 1
    meeting, member, place = meeting[shared], member[shared], place[shared]
    if not len(meeting):
        return np.zeros((2, 0), np.uint64)
    flip, rest = member & np.uint64(0xFF), member >> np.uint64(8)
    half = (meeting & LOW) ^ FLIPS[flip.astype(np.int64)]
    owner = np.where(meeting >> HALF == 0, (half << HALF) | rest, (rest << HALF) | half)
    found = _near(place, rest, owner)
    # equal in the flipped half: the rest may hold all three differing bits
    own = flip == 0
    own[own] = np.bincount(place[own])[place[own]] > 1
    if own.any():
        found += _near(np.repeat(place[own], 33), (rest[own][:, None] ^ FLIPS).ravel(),
                       np.repeat(owner[own], 33))
    a, b = np.concatenate(found, axis=1)
    near = (a != b) & (np.bitwise_count(a ^ b) <= MAX_DISTANCE)
    pairs = np.stack([np.minimum(a, b)[near], np.maximum(a, b)[near]])
    return np.unique(pairs, axis=1)


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run ``_links`` over sorted rows, holding back the last, perhaps unfinished, meeting point."""
    held: list[np.ndarray] = []

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        a, b = _links(rows[0], rows[1]).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        rows = np.stack([batch[c].to_numpy(zero_copy_only=False).view(np.uint64)
                         for c in ("meeting", "member")])
        if rows.shape[1] and rows[0][0] != rows[0][-1]:
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            yield linked(np.concatenate([*held, rows[:, :cut]], axis=1))
            held = [rows[:, cut:]]
        elif rows.shape[1]:
            if held and held[-1][0][-1] != rows[0][0]:
                yield linked(np.concatenate(held, axis=1))
                held = []
            held.append(rows)
    if held:
        yield linked(np.concatenate(held, axis=1))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most three bits apart."""
    variants = prints.select("fingerprint").mapInArrow(_variants, "meeting long, member long")
    return (variants.repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(_link_batches, "a long, b long"))


def connected(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it reaches: (node, root).

    Alternates large-star and small-star steps, each of which re-hangs nodes
    from a smaller neighbour, until nothing moves; the number of steps grows
    with the logarithm of the graph, not its diameter.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()

    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("node").agg(F.min("root").alias("low"))

    edges = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("root").alias("node"),
                                              F.col("node").alias("root")))
        large = both.join(lowest(both), "node").where("root > node").select(
            F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct()
        low = lowest(large)
        small = large.join(low, "node").where("root != low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(small.unionByName(low.withColumnRenamed("low", "root")).distinct(), "edges")
        before, now = now, state(edges)
    return edges


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group the near copies in ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links of at most three
    differing bits.  Texts are lower-cased in A-Z and split at ASCII white
    space; a text shorter than a shingle counts as one shingle.  Null, empty and
    blank texts have fingerprint zero and link like any other.  A null doc_id
    keeps its row and never names a group unless no other id is in it.
    """
    prints = stored(add_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected(fingerprint_links(distinct))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(firsts, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, with all columns of ``docs``.

    The kept document is the one with the group's smallest doc_id; of rows that
    share that doc_id, one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept"))).drop("_kept") \
        .dropDuplicates(["doc_id"])
