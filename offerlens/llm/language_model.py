"""Score texts with a maximum-entropy language model whose weights grow with the text.

The model predicts each word in three steps: the group of its class and the class
in that group, each by a softmax of eight outcomes over features of the two words
before it (each word, the pair, and the skip over the nearer one), and the word
within its class, by its share of the class's count.  Frequent words are in classes
of similar frequency, the most frequent in one each; the others are spread over the
last classes by a hash of the word.

A feature has a weight for every outcome that followed it in training.  Features
are named by a hash of their words, in a space many times larger than the number
of words read, so hardly any two share their weights.  Weights are kept in whole
steps of ``UNIT``, so those that average out near zero vanish.

Texts are cut into blocks of numbered words.  The counts of all words are summed
by range of the words' hash, and every block gets back those of its own words.  Each block is trained on its own from zero weights,
which are then averaged per feature, weighted by how often each block saw it.
The weights of all features outgrow any one task: they are summed by range of the
hash, and every block gets back only those of the features it contains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import stored

#: Follows the last word of every text; no word is empty.
END = b""
#: A class is one of ``WIDE`` in one of ``WIDE`` groups.  Node 0 chooses the group, node 1 + g within group g.
WIDE = 8
CLASSES, NODES = WIDE * WIDE, WIDE + 1
UNIT = 1 / 8
#: In place of a number of outcomes: only the class is listed, and its group has the same weight.
PATH = 255
ONES = np.ones(WIDE, np.float32)
#: Places per gradient step.
STEP = 4096
#: Bytes of text in a block, and sightings of features in a range of the weight table.
BLOCK, RANGE = 8 << 20, 1 << 21
#: A word is frequent from this share of all words on; that bounds how many are.
FREQUENT = 1 / 50_000
#: Rare words are counted by this many values of their hash; every number of rare classes divides it.
SHARES = 840
WEIGHTS = "seen binary, sizes binary, outcomes binary, weights binary"


def words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text, then the end."""
    return [*(text or b"").lower().split(), END]


def cut_blocks(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` (text binary, held_out and any others) into stored blocks of about ``BLOCK`` bytes of text.

    A block has its distinct words, the number of each word in the texts, and the
    other columns with the size of each text; ``learned`` counts its training words.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        numbers, ids = defaultdict(count().__next__), []

        def packed() -> pa.RecordBatch:
            table, sink = pa.Table.from_batches(held).combine_chunks(), pa.BufferOutputStream()
            table = table.append_column("size", pa.array([len(x) for x in ids], pa.int64()))
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            learned = sum(len(x) for x, out in zip(ids, table["held_out"].to_pylist()) if not out)
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([learned], pa.int64()),
                 *(pa.array([x], pa.binary()) for x in (
                     sink.getvalue().to_pybytes(), _packed_words(numbers), _planes(np.concatenate(ids), "<u4")))],
                ["block", "learned", "docs", "words", "ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                held.append(part.drop_columns(["text"]))
                for text in part["text"]:
                    found = words(text := text.as_py())
                    ids.append(np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found)))
                    size += len(text or b"")
                if size >= BLOCK:
                    yield packed()
                    block, held, size = block + 1, [], 0
                    numbers, ids = defaultdict(count().__next__), []
        if held:
            yield packed()

    return stored(docs.mapInArrow(pack, "block long, learned long, docs binary, words binary, ids binary"),
                  "text-blocks")


def hashes_of(found: list[bytes]) -> np.ndarray:
    """A hash of 64 bits for every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def count_words(blocks: DataFrame, total: int) -> DataFrame:
    """Count the words of ``blocks`` in all their training text, which has ``total`` words.

    Returns, for every block and range of hashes, the counts of the block's words in
    that range, in their order in the block.  Block -1 has each range's frequent words
    with their counts, and the sightings and then the number of its rare words by hash.
    """
    ranges, least = word_ranges(total), total * FREQUENT

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                found, docs = _unpacked_words(row["words"]), pa.ipc.open_stream(row["docs"]).read_all()
                learn = np.repeat(~docs["held_out"].to_numpy(), docs["size"].to_numpy())
                seen = np.bincount(_numbers(row["ids"], "<u4")[learn], minlength=len(found))
                parts = [(k, part) for k, part in enumerate(by_range(hashes_of(found), ranges)) if len(part)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(parts), pa.int64()), pa.array([k for k, _ in parts], pa.int32()),
                    pa.array([_packed_words([found[i] for i in part]) for _, part in parts], pa.binary()),
                    pa.array([_planes(seen[part], "<u4") for _, part in parts], pa.binary())],
                    ["block", "range", "words", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        numbers, ids = defaultdict(count().__next__), []
        for data in table["words"]:
            found = _unpacked_words(data.as_py())
            ids.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
        sums = np.bincount(np.concatenate(ids), np.concatenate(
            [_numbers(x.as_py(), "<u4") for x in table["counts"]])).astype(np.int64)
        found, often = list(numbers), (sums >= least) & (sums > 0)
        rare = ~often & (sums > 0)
        share = share_of(hashes_of(found))[rare]
        return pa.table({
            "block": pa.array([*table["block"].to_pylist(), -1], pa.int64()),
            "range": pa.array([*table["range"].to_pylist(), table["range"][0].as_py()], pa.int32()),
            "counts": pa.array([_planes(x, "<i8") for x in (*(sums[x] for x in ids), sums[often])], pa.binary()),
            "frequent": pa.array([None] * len(ids) + [[found[i] for i in np.flatnonzero(often)]],
                                 pa.list_(pa.binary())),
            "rare": pa.array([None] * len(ids) + [np.concatenate([
                np.bincount(share, sums[rare], SHARES), np.bincount(share, minlength=SHARES)]).astype(np.int64)],
                pa.list_(pa.int64()))})

    return stored(blocks.mapInArrow(tally, "block long, range int, words binary, counts binary").groupBy("range")
                  .applyInArrow(add_up, "block long, range int, counts binary, frequent array<binary>, "
                                        "rare array<long>"), "word-counts")


def word_ranges(total: int) -> int:
    """Number of ranges that the counts of ``total`` words are summed in."""
    return max(8, ceil(total / RANGE))


def by_range(hashes: np.ndarray, ranges: int) -> list[np.ndarray]:
    """Places of the hashes in each range, in order."""
    of = (hashes % np.uint64(ranges)).astype(np.int64)
    return np.split(np.argsort(of, kind="stable"), np.cumsum(np.bincount(of, minlength=ranges))[:-1])


def share_of(hashes: np.ndarray) -> np.ndarray:
    """Which of the ``SHARES`` of rare words each hash is in."""
    return ((hashes >> np.uint64(32)) % np.uint64(SHARES)).astype(np.int64)


@dataclass
class Vocabulary:
    """Counts and classes of words; ``frequent`` holds the frequent ones with their counts.

    ``rare`` has the number of sightings in each class of the other words.
    """

    frequent: dict[bytes, int]
    rare: np.ndarray
    total: int
    distinct: int
    classes: np.ndarray = field(init=False)
    class_logs: np.ndarray = field(init=False)
    bias: np.ndarray = field(init=False)

    def __post_init__(self):
        """Class by share of the frequent words' counts, from frequent to rare."""
        self.first_rare = CLASSES - len(self.rare)
        counts = np.array(list(self.frequent.values()), np.int64)
        mass = np.cumsum(counts) - counts / 2
        order = np.unique((mass / max(counts.sum(), 1) * self.first_rare * 1.5).astype(np.int64),
                          return_inverse=True)[1]
        self.classes = np.minimum(order, self.first_rare - 1)
        sums = np.bincount(self.classes, counts, self.first_rare)
        # rare words count one more than seen, and one more word stands for all unseen ones
        sums = np.append(sums, self.rare + 1)
        self.class_logs = np.log10(np.maximum(sums, 1))
        share = (sums + 1).reshape(WIDE, WIDE)
        share = np.vstack([share.sum(axis=1), share])
        self.bias = np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)
        self.places = {word: k for k, word in enumerate(self.frequent)}

    def look_up(self, found: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and whether it is frequent."""
        place = np.fromiter(map(self.places.get, found, repeat(-1)), np.int64, len(found))
        classes, often = share_of(hashes) % len(self.rare) + self.first_rare, place >= 0
        classes[often] = self.classes[place[often]]
        return classes.astype(np.uint8), often


def read_vocabulary(counts: DataFrame, total: int) -> Vocabulary:
    """The vocabulary of ``count_words``; at most 1 / ``FREQUENT`` words go to the driver."""
    sums = counts.where("block = -1")
    top = [(bytes(word), n) for r in sums.where(F.size("frequent") > 0).select("frequent", "counts").collect()
           for word, n in zip(r["frequent"], _numbers(bytes(r["counts"]), "<i8").tolist())]
    top.sort(key=lambda x: (-x[1], x[0]))
    rare = np.zeros(2 * SHARES, np.int64)
    for r in sums.select(F.posexplode("rare").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect():
        rare[r["at"]] = r["n"]
    seen, distinct = rare.reshape(2, SHARES)
    # the rare words' share of the classes is their share of the text, up to an eighth
    classes = min(max(round(int(seen.sum() + distinct.sum()) / max(total, 1) * CLASSES), 1), CLASSES // 8)
    of = np.arange(SHARES) % classes
    return Vocabulary(dict(top), np.bincount(of, seen + distinct, classes).astype(np.int64), total,
                      len(top) + int(distinct.sum()))


@dataclass
class Block:
    """The words of one block end to end, and the features before each of them."""

    docs: pa.Table
    sizes: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    classes: np.ndarray
    often: np.ndarray
    keys: np.ndarray
    features: np.ndarray


def read_block(block: dict[str, bytes], vocabulary: Vocabulary, bits: int) -> Block:
    """Unpack a row of ``cut_blocks``; ``keys`` are its distinct features' hashes of ``bits`` bits, in order."""
    docs, found = pa.ipc.open_stream(block["docs"]).read_all(), _unpacked_words(block["words"])
    ids, sizes, hashes = _numbers(block["ids"], "<i4"), docs["size"].to_numpy(), hashes_of(found)
    starts, begin = np.cumsum(sizes) - sizes, len(found)
    near, far = np.roll(ids, 1), np.roll(ids, 2)
    near[starts], far[starts] = begin, begin + 1  # no feature reaches into the text before
    far[starts[sizes > 1] + 1] = begin
    odd = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                  0xD6E8FEB86659FD93)]
    known = np.append(hashes, np.array([1, 2], np.uint64))
    mixed = np.concatenate([known * odd[0], known * odd[1], known[near] * odd[2] + known[far] * odd[3]])
    keys, ranks = ranked((mixed >> np.uint64(64 - bits)).astype(np.int64))
    features = np.stack([ranks[near], ranks[far + len(known)], ranks[2 * len(known):]])
    return Block(docs, sizes, ids, hashes, *vocabulary.look_up(found, hashes), keys, features)


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the place of every value among them."""
    shift = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + shift > 63:
        return np.unique(values, return_inverse=True)
    both = np.sort((values << shift) + np.arange(len(values)))  # faster than to sort places
    ordered = both >> shift
    new = np.diff(ordered, prepend=-1) > 0
    ranks = np.empty(len(values), np.int32)
    ranks[both & ((1 << shift) - 1)] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], ranks


def choices(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that lead to each class and the outcome at each of them, two to a row."""
    group, inner = np.divmod(classes, WIDE)
    return np.stack([np.zeros_like(group), group + 1], axis=1), np.stack([group, inner], axis=1)


def train_block(features: np.ndarray, classes: np.ndarray, distinct: int, bias: np.ndarray,
                rate: float) -> tuple[np.ndarray, ...]:
    """Gradient steps over the places of a block, from zero weights.

    Returns how often each of the ``distinct`` features was seen and how many
    outcomes followed it (``PATH`` if it was seen once), then feature by feature each
    such outcome (``WIDE`` times its node, plus its number there) and its weight.
    """
    seen = np.bincount(features.ravel(), minlength=distinct)
    # a feature seen once has no weight yet when it is met, so only the others need a row;
    # it takes one step of full size towards its outcomes
    row_of = np.where(seen > 1, np.cumsum(seen > 1), 0).astype(np.int32) * NODES
    several = np.flatnonzero(seen > 1)
    weights = np.zeros(((len(several) + 1) * NODES, WIDE), np.float32)
    squares, met = np.full_like(weights, 1e-2), np.zeros(weights.shape, bool)
    nodes, outcomes = choices(classes)
    for kind in features:
        met.ravel()[(row_of[kind].astype(np.int64)[:, None] + nodes) * WIDE + outcomes] = True
    met[:NODES] = False
    last = np.zeros(len(weights), np.int32)
    for k in range(0, len(classes), STEP):
        node, own = nodes[k:k + STEP].ravel(), outcomes[k:k + STEP].ravel()
        rows = np.repeat(row_of.take(features[:, k:k + STEP]).astype(np.int64), 2, axis=1) + node
        error = bias.take(node, axis=0)
        for row in rows:
            error += weights.take(row, axis=0)
        np.exp(error, out=error)
        error /= (error @ ONES)[:, None]
        error[np.arange(len(own)), own] -= 1
        for row in rows:
            held = np.flatnonzero(row >= NODES)
            row, place = row[held], np.arange(len(held), dtype=np.int32)
            # places that share a row are told by the last of them
            last[row] = place
            teller = last.take(row)
            tells = teller == place
            touched, group = row[tells], (np.cumsum(tells) - 1).take(teller)
            slope = np.bincount((group[:, None] * WIDE + np.arange(WIDE)).ravel(), error.take(held, axis=0).ravel(),
                                len(touched) * WIDE).reshape(-1, WIDE).astype(np.float32)
            slope *= met.take(touched, axis=0)
            square = squares.take(touched, axis=0)
            square += slope * slope
            squares[touched] = square
            slope *= rate
            slope /= np.sqrt(square, out=square)
            weights[touched] = weights.take(touched, axis=0) - slope
    once = [np.flatnonzero(seen[kind] == 1) for kind in features]
    place, single = np.concatenate(once), np.concatenate([kind[p] for kind, p in zip(features, once)])
    sizes = np.zeros(distinct, np.int64)
    sizes[several], sizes[single] = met.reshape(-1, NODES * WIDE)[1:].sum(axis=1), 1
    at, first = np.flatnonzero(met), (np.cumsum(sizes) - sizes)[single]
    rest = np.ones(sizes.sum(), bool)
    rest[first] = False
    codes, learned = np.empty(len(rest), np.uint8), np.full(len(rest), rate, np.float32)
    codes[rest], learned[rest] = at % (NODES * WIDE), weights.ravel()[at]
    codes[first] = nodes[place, 1] * WIDE + outcomes[place, 1]
    sizes[single] = PATH
    return seen, sizes, codes, learned


def listed(sizes: np.ndarray) -> np.ndarray:
    """How many outcomes are listed for each feature."""
    return np.where(sizes == PATH, 1, sizes).astype(np.int64)


def spread(features: np.ndarray, sizes: np.ndarray, outcomes: np.ndarray,
           weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of every weight in a table with a row of all outcomes per feature, and the weights."""
    at, path = np.repeat(features.astype(np.int64) * (NODES * WIDE), listed(sizes)), np.repeat(
        sizes == PATH, listed(sizes))
    return (np.append(at + outcomes, at[path] + (outcomes[path] // WIDE - 1)),
            np.append(weights, weights[path]))


def in_units(weights: np.ndarray) -> np.ndarray:
    """Weights as whole numbers of ``UNIT``, in a byte each."""
    return np.clip(np.rint(weights / UNIT), -127, 127).astype(np.int8)


def _planes(values: np.ndarray, kind: str) -> bytes:
    """Compress numbers, all first bytes before all second ones; their count comes first."""
    data = np.ascontiguousarray(values, kind)
    planes = data.view(np.uint8).reshape(-1, data.itemsize).T.tobytes()
    return len(data).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _numbers(data: bytes, kind: str) -> np.ndarray:
    count, size = int.from_bytes(data[:4], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[4:], count * size, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(size, count).T.copy().view(kind).ravel()


def _packed_words(found: Iterable[bytes]) -> bytes:
    """Compress words; none of them has a line break."""
    return _planes(np.frombuffer(b"\n".join(found), np.uint8), "u1")


def _unpacked_words(data: bytes) -> list[bytes]:
    return _numbers(data, "u1").tobytes().split(b"\n")


def learned_weights(blocks: DataFrame, vocabulary: Vocabulary, rate: float = 0.5) -> DataFrame:
    """Train on the documents of ``blocks`` that are not held out.

    Returns, for every block and range of the weight table, the weights of the
    block's features in that range: block, range, sizes (outcomes per feature),
    outcomes and weights.
    """
    sightings = 3 * max(vocabulary.total, 1)
    # at least sixteen places in the table for every feature that there can be
    bits = table_bits(vocabulary)
    ranges = 1 << max(4, ceil(log2(sightings / RANGE)))
    width = (1 << bits) // ranges

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                block = read_block(row, vocabulary, bits)
                learn = np.repeat(~block.docs["held_out"].to_numpy(), block.sizes)
                seen, sizes, outcomes, weights = train_block(
                    block.features[:, learn], block.classes[block.ids[learn]], len(block.keys),
                    vocabulary.bias, rate)
                cuts = np.searchsorted(block.keys, np.arange(ranges + 1) * width)
                inner = np.append(0, np.cumsum(listed(sizes)))[cuts]
                parts = [(k, *cuts[k:k + 2], *inner[k:k + 2]) for k in range(ranges) if cuts[k] < cuts[k + 1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(parts), pa.int64()),
                    pa.array([r[0] for r in parts], pa.int32()),
                    pa.array([_planes(np.diff(block.keys[a:b], prepend=k * width), "<i8")
                              for k, a, b, _, _ in parts], pa.binary()),
                    pa.array([_planes(seen[a:b], "<u4") for _, a, b, _, _ in parts], pa.binary()),
                    pa.array([_planes(sizes[a:b], "u1") for _, a, b, _, _ in parts], pa.binary()),
                    pa.array([_planes(outcomes[a:b], "u1") for *_, a, b in parts], pa.binary()),
                    pa.array([_planes(in_units(weights[a:b]), "i1") for *_, a, b in parts], pa.binary())],
                    ["block", "range", "keys", "seen", "sizes", "outcomes", "weights"])

    def average(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        column = lambda name, kind: [_numbers(x.as_py(), kind) for x in table[name]]
        keys = [np.cumsum(k) for k in column("keys", "<i8")]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        distinct, feature = ranked(np.concatenate(keys))
        seen = np.concatenate(column("seen", "<u4")).astype(np.float64)
        sizes = np.concatenate(column("sizes", "u1"))
        at, weights = spread(feature, sizes, np.concatenate(column("outcomes", "u1")),
                             np.concatenate(column("weights", "i1")) * np.repeat(seen, listed(sizes)))
        pairs, pair = ranked(at)
        sums = np.bincount(pair, weights, len(pairs))
        means = np.rint(sums / np.bincount(feature, seen, len(distinct))[pairs // (NODES * WIDE)]).astype(np.int8)
        pairs, means = pairs[means != 0], means[means != 0]
        size, outcomes = np.bincount(pairs // (NODES * WIDE), minlength=len(distinct)), pairs % (NODES * WIDE)
        two = np.flatnonzero(size == 2)
        group = (np.cumsum(size) - size)[two]
        path = (means[group] == means[group + 1]) & (outcomes[group + 1] // WIDE == outcomes[group] + 1)
        outcomes, means = (np.delete(x, group[path]) for x in (outcomes.astype(np.uint8), means))
        size[two[path]] = PATH
        first, sizes = (np.cumsum(listed(size)) - listed(size))[feature], size[feature]
        size = listed(sizes)
        after = np.cumsum(size)
        taken = np.repeat(first - after + size, size) + np.arange(size.sum())
        inner = np.append(0, after)[ends]
        return pa.table({
            "block": table["block"], "range": table["range"],
            "sizes": pa.array([_planes(x, "u1") for x in np.split(sizes, ends)], pa.binary()),
            "outcomes": pa.array([_planes(x, "u1") for x in np.split(outcomes[taken], inner)], pa.binary()),
            "weights": pa.array([_planes(x, "i1") for x in np.split(means[taken], inner)], pa.binary())})

    return blocks.mapInArrow(train, f"block long, range int, keys binary, {WEIGHTS}").groupBy("range") \
        .applyInArrow(average, f"block long, range int, {WEIGHTS.partition(', ')[2]}")


def table_bits(vocabulary: Vocabulary) -> int:
    """Bits of a feature's hash: sixteen values or more for every feature there can be."""
    return max(24, ceil(log2(3 * max(vocabulary.total, 1))) + 4)


def log_shares(features: np.ndarray, classes: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Natural log probability of the class at every place; ``weights`` has a row per feature and node."""
    nodes, outcomes = (x.ravel() for x in choices(classes))
    rows = np.repeat(features.astype(np.int64) * NODES, 2, axis=1) + nodes
    scores = weights.take(rows[0], axis=0).astype(np.float32)
    scores += weights.take(rows[1], axis=0)
    scores += weights.take(rows[2], axis=0)
    scores *= UNIT
    scores += bias.take(nodes, axis=0)
    own = scores[np.arange(len(nodes)), outcomes]
    return (own - np.log(np.exp(scores, out=scores) @ ONES)).reshape(-1, 2).sum(axis=1)


def score_blocks(blocks: DataFrame, weights: DataFrame, vocabulary: Vocabulary, counts: DataFrame,
                 others: str) -> DataFrame:
    """Score every document of ``blocks`` by ``learned_weights`` and ``count_words``; ``others`` are columns to keep.

    Adds n_tokens (words and the end), n_known (seen in training), train_tokens,
    base_score and score.  base_score is the log10 probability under single-word
    counts plus one; score is the model's.  A null text is empty and scores its
    end alone.
    """
    bits, names = table_bits(vocabulary), [c.split()[0] for c in others.split(", ")]
    ranges = word_ranges(vocabulary.total)

    def score(packed: pa.Table, learned: pa.Table) -> pa.Table:
        block, learned = read_block(packed.to_pylist()[0], vocabulary, bits), learned.sort_by("range")
        column = lambda name, kind: np.concatenate(
            [np.zeros(0, kind), *(_numbers(x.as_py(), kind) for x in learned[name].drop_null())])
        seen = np.empty(len(block.hashes), np.int64)
        seen[np.concatenate(by_range(block.hashes, ranges))] = column("counts", "<i8")
        sizes = column("sizes", "u1")
        table = np.zeros((len(sizes) * NODES, WIDE), np.int8)
        at, units = spread(np.arange(len(sizes)), sizes, column("outcomes", "u1"), column("weights", "i1"))
        table.ravel()[at] = units
        logs = np.log10(seen + 1)
        shares = np.where(block.often, np.log10(np.maximum(seen, 1)), logs) - vocabulary.class_logs[block.classes]
        classes, model = block.classes[block.ids], np.empty(len(block.ids))
        for k in range(0, len(model), STEP):
            model[k:k + STEP] = log_shares(block.features[:, k:k + STEP], classes[k:k + STEP], table, vocabulary.bias)
        starts = np.cumsum(block.sizes) - block.sizes
        known, base, own = (np.add.reduceat(x, starts) for x in (
            (seen > 0).astype(np.int64)[block.ids], logs[block.ids], model / np.log(10) + shares[block.ids]))
        return pa.table({name: block.docs[name] for name in names} | {
            "n_tokens": block.sizes, "n_known": known, "train_tokens": np.full(len(known), vocabulary.total),
            "base_score": base - block.sizes * np.log10(vocabulary.total + vocabulary.distinct + 1), "score": own})

    learned = weights.unionByName(counts.where("block >= 0").select("block", "range", "counts"),
                                  allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(learned.groupBy("block")).applyInArrow(
        score, f"{others}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_held_out(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Train on the documents outside one fold by doc_id and score all of ``docs``.

    Adds held_out to the columns of ``score_blocks``.  A null doc_id counts as empty text.
    """
    marked = docs.select("doc_id", F.col("text").cast("binary").alias("text"), (F.pmod(F.crc32(
        F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds)) == held_out).alias("held_out"))
    blocks = cut_blocks(marked)
    total = blocks.agg(F.coalesce(F.sum("learned"), F.lit(0))).first()[0]
    counts = count_words(blocks, total)
    known = read_vocabulary(counts, total)
    others = f"doc_id {marked.schema['doc_id'].dataType.simpleString()}, held_out boolean"
    return score_blocks(blocks, learned_weights(blocks, known), known, counts, others)
