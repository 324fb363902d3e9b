"""Exact similarity search over vector tables.

Exact top-k compares every probe with every candidate.  Both sides are packed into
blocks, matrices of a few thousand vectors, which are stored once and compressed; a cross
join of the blocks then brings each pair of them to one task, where a matrix product scores it.
Blocks are read again for every pair but never copied, so what a search writes grows
with its input and its result, not with the number of pairs.  Vectors that are mostly
zeros, as those of short texts are, are multiplied only where they share a column and
can still be among the best.

Scores are rounded to 6 decimals before ranking and ties go to the smaller
candidate id, so results do not depend on how blocks or partitions fall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import checkpoint_root

DOT, COSINE, L2 = "dot", "cosine", "l2"
METRICS = (DOT, COSINE, L2)

# Rows per probe block and per candidate block.
PROBE_BLOCK_ROWS = 8192
CANDIDATE_BLOCK_ROWS = 8192
# Candidate blocks in a partition, which a task holds in memory while it passes its probes by.
BLOCKS_PER_TASK = 8
# Tasks of a search for each core, as long as there are pairs of partitions for them.
TASKS_PER_CORE = 4
# Probe rows multiplied at once inside a block, bounding the score matrix.
_CHUNK = 256
# Vectors, at most, that are compressed together before they are dealt to partitions.
_DEALT = 64


def valid_vector(col: str = "embedding", dim: int = 384) -> Column:
    """True for a non-null vector of exactly ``dim`` finite values."""
    v = F.col(col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return v.isNotNull() & (F.size(v) == dim) & F.coalesce(finite, F.lit(False))


def squared_norm(col: str = "embedding") -> Column:
    """Sum of squares of a vector, in double."""
    return F.aggregate(F.col(col), F.lit(0.0),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def _parts(n: int, rows: int) -> int:
    return max(1, int(math.ceil(n / float(rows))))


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def _by_column(x: np.ndarray) -> list[np.ndarray]:
    """For each column the rows that have a value there, in ascending order."""
    rows, columns = np.nonzero(x)
    order = np.argsort(columns.astype(np.int32), kind="stable")
    return np.split(rows[order], np.cumsum(np.bincount(columns, minlength=x.shape[1]))[:-1])


def _select_topk(key: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, positions of the k smallest keys, ties broken by position.

    Returns ``(rows, cols)`` ordered by row, then key, then position.  Fully
    vectorised: one partial sort per row finds the k-th key, a comparison
    and a running count settle ties at it, and only k entries per row are
    sorted.  Entries with an infinite key are never chosen.
    """
    m, n = key.shape
    kk = min(k, n)
    if kk == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    if n > kk:
        part = np.argpartition(key, kk - 1, axis=1)[:, :kk]
        kth = np.take_along_axis(key, part, axis=1).max(axis=1)[:, None]
        less = key < kth
        need = kk - less.sum(axis=1, keepdims=True)
        ties = key == kth
        chosen = less | (ties & (np.cumsum(ties, axis=1) <= need))
    else:
        chosen = np.ones_like(key, dtype=bool)
    rows, cols = np.nonzero(chosen)
    rows, cols = rows.reshape(m, kk), cols.reshape(m, kk)
    order = np.argsort(key[rows, cols], axis=1, kind="stable")
    rows = np.take_along_axis(rows, order, axis=1).ravel()
    cols = np.take_along_axis(cols, order, axis=1).ravel()
    finite = np.isfinite(key[rows, cols])
    return rows[finite], cols[finite]


def _one_row(ids: pa.Array, v: pa.Array, cells: pa.Array, compress: bool) -> dict[str, pa.Array]:
    """Vectors as one row: ``ids``, ``matrix``, whether that is ``compressed``, and ``cells``."""
    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), values)
    matrix = v.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
    held = matrix.tobytes()
    if compress:
        # Parquet lists each different value once; taken as integers, all bits are kept
        out = pa.BufferOutputStream()
        pq.write_table(pa.table({"v": matrix.view(np.int32)}), out, compression="zstd", write_statistics=False)
        held = min(held, out.getvalue().to_pybytes(), key=len)
    return {"ids": whole(ids), "matrix": pa.array([held]), "compressed": pa.array([len(held) < matrix.nbytes]),
            "cells": whole(cells)}


def _matrix(block: pa.RecordBatch, row: int, n: int, name: str = "matrix", flag: str = "compressed") -> np.ndarray:
    """The ``n`` vectors that ``_one_row`` put into a row."""
    held = block[name][row].as_buffer()
    if block[flag][row].as_py():
        held = pq.read_table(pa.BufferReader(held), use_threads=False)["v"].to_numpy()
    return np.frombuffer(held, np.float32).reshape(n, -1)


_ROW = "ids array<{}>, matrix binary, compressed boolean, cells array<array<int>>"


def _dealt(vectors: DataFrame, parts: int, rows: int) -> DataFrame:
    """``vectors`` (id, v, cells) spread evenly over ``parts`` partitions, a few compressed together in a row.

    These are few against the ``rows`` of a block, so that partitions differ little.
    """
    few = max(1, min(_DEALT, rows // _DEALT))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, few):
                part = batch.slice(start, few)
                yield pa.RecordBatch.from_pydict(_one_row(part["id"], part["v"], part["cells"], True))

    return vectors.mapInArrow(run, _ROW.format(vectors.schema["id"].dataType.simpleString())).repartition(parts)


def _undealt(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The vectors in rows of ``_dealt``."""
    for row in range(batch.num_rows):
        ids = batch["ids"][row].values
        matrix = _matrix(batch, row, len(ids))
        ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * matrix.shape[1])
        yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, pa.array(matrix.ravel())),
                                          batch["cells"][row].values], names=["id", "v", "cells"])


def pack(vectors: DataFrame, rows: int, by_cell: bool = False, compress: bool = False) -> DataFrame:
    """Blocks of about ``rows`` vectors from each partition of ``vectors`` (id, v, cells).

    ``v`` holds floats, all of one width.  ``cells`` is an array of the cells that a vector
    lies in or asks for, or null.  A block has its vectors' ``ids``, ``places`` (where each
    id comes among the sorted ids of the partition, of which there are ``size``), ``matrix``,
    whether that is ``compressed``, and ``cells``.  Vectors stand in the order of their ids;
    with ``by_cell`` each has one cell, and that comes first.  ``vectors`` may also come
    from ``_dealt``.
    """
    dealt = "ids" in vectors.columns
    id_type = vectors.schema["ids"].dataType.elementType if dealt else vectors.schema["id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [few for b in batches if b.num_rows for few in (_undealt(b) if dealt else [b])]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        del held
        table = table.take(pc.sort_indices(table["id"]))
        places = np.arange(len(table), dtype=np.int32)
        if by_cell:
            places = pc.sort_indices(pc.list_element(table["cells"], 0)).to_numpy().astype(np.int32)
            table = table.take(places)
        # equal blocks; one with a few vectors more beats a small one beside it
        size = -(-len(table) // max(1, round(len(table) / rows)))
        for start in range(0, len(table), size):
            part = table.slice(start, size).combine_chunks()
            row = _one_row(*(part[name].chunk(0) for name in ("id", "v", "cells")), compress)
            yield pa.RecordBatch.from_pydict(row | {
                "places": pa.array([places[start:start + size].tobytes()], pa.binary()),
                "size": pa.array([len(table)], pa.int32())})

    return vectors.mapInArrow(run, _ROW.format(id_type.simpleString()) + ", places binary, size int")


class _Best:
    """The best ``k`` candidates so far of each probe in a block.

    ``score`` holds rounded scores in millionths, larger being better (distances count
    negative), and ``place`` the candidates' places in the order of ids.
    """

    def __init__(self, probes: np.ndarray, k: int, metric: str):
        self.k, self.metric = k, metric
        self.probes = self._scaled(probes)
        self.squares = _squares(self.probes)
        self.terms = np.count_nonzero(self.probes, axis=1)
        self.uses = np.count_nonzero(self.probes, axis=0)
        self.having = None
        self.score = np.full((len(probes), k), -np.inf)
        self.place = np.full((len(probes), k), np.iinfo(np.int32).max, dtype=np.int64)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float64)
        if self.metric == COSINE:
            length = np.sqrt(_squares(x))
            x /= np.where(length > 0, length, 1)[:, None]
        return x

    def _rounded(self, dots: np.ndarray, p_squares: np.ndarray, c_squares: np.ndarray) -> np.ndarray:
        if self.metric == L2:
            return -np.rint(np.sqrt(np.maximum(p_squares + c_squares - 2.0 * dots, 0.0)) * 1e6)
        return np.rint(dots * 1e6)

    def add(self, candidates: np.ndarray, places: np.ndarray, rows: np.ndarray | None = None,
            own: np.ndarray | None = None) -> None:
        """Offer ``candidates``, in the order of ``places``, to the probes in ``rows`` (all if None).

        ``own`` gives for each probe the row of the one candidate that it must not find, or -1.
        """
        c = self._scaled(candidates)
        squares = _squares(c)
        if self.metric == COSINE and not squares.all():
            # no angle to a vector of length zero
            used = np.flatnonzero(squares)
            if not len(used):
                return
            if own is not None:
                at = np.full(len(c) + 1, -1)
                at[used] = np.arange(len(used))
                own = at[own]
            c, squares, places = c[used], squares[used], places[used]
        # one more column makes the product fall with the distance
        wide = np.column_stack([c, -squares / 2]) if self.metric == L2 else c
        length = math.sqrt(_squares(wide).max())
        rows = np.arange(len(self.probes)) if rows is None else rows
        small = length * math.sqrt(self.squares.max() + 1) < 1e30
        wide = wide.astype(np.float32) if small else wide
        if own is None and self.metric != L2 and len(rows) == len(self.probes):
            rows = self._add_by_column(c, squares, wide, length, places)
        for start in range(0, len(rows), _CHUNK):
            self._add(c, squares, wide, length, places, rows[start:start + _CHUNK], own)

    def _add_by_column(self, c, squares, wide, length, places) -> np.ndarray:
        """Offer each probe the candidates that share a column with it, rare columns first.

        A probe is done when no candidate without a value in the columns seen so far can be among
        its best.  Returns the probes that are not done; vectors with few zeros are all returned.
        """
        counts = np.count_nonzero(c, axis=0)
        every = np.arange(len(self.probes))
        if counts @ self.uses >= len(c) * len(every):
            return every
        having = _by_column(c)
        if self.having is None:
            self.having = _by_column(self.probes)
        # two bounds on what the columns still to come can add to a score
        largest = np.abs(c).max(axis=0)
        squares_left = self.squares * (1 + 1e-12)
        sum_left = np.abs(self.probes) @ largest * (1 + 1e-9)
        open_ = np.ones(len(every), dtype=bool)
        for column in np.argsort(counts, kind="stable"):
            rows = self.having[column]
            rows = rows[open_[rows]]
            if not len(rows):
                continue
            part = having[column]
            if len(part):
                for start in range(0, len(rows), _CHUNK):
                    self._add(c, squares, wide, length, places, rows[start:start + _CHUNK], None, part)
            value = self.probes[rows, column]
            squares_left[rows] -= value * value
            sum_left[rows] -= np.abs(value) * largest[column]
            most = np.minimum(np.sqrt(np.maximum(squares_left[rows], 0)) * length, sum_left[rows])
            open_[rows] = most * (1 + 1e-9) * 1e6 + 0.51 >= self.score[rows, -1]
        return every[open_]

    def _add(self, c, squares, wide, length, places, rows, own, part=None) -> None:
        """Score in single precision, and again in double what may be among the best.

        With ``part`` only the candidates at these positions, in ascending order, are offered.
        """
        if part is not None:
            squares, wide, places = squares[part], wide[part], places[part]
        p, k = self.probes[rows], self.k
        p_squares = self.squares[rows]
        near = p.astype(wide.dtype)
        if self.metric == L2:
            near = np.column_stack([near, np.ones(len(p), wide.dtype)])
        # columns in which no probe of the chunk has a value add nothing
        used = np.flatnonzero(near.any(axis=0))
        rough = near[:, used] @ wide[:, used].T if 2 * len(used) < near.shape[1] else near @ wide.T
        if own is not None:
            at = np.flatnonzero(own[rows] >= 0)
            rough[at, own[rows[at]]] = -np.inf
        # bound on the error of a sum of so many products in single precision
        error = 1.1 * (self.terms[rows] + 6) * 2.0 ** -24 * np.sqrt(p_squares + (self.metric == L2)) * length
        floor, last = self.score[rows, -1], self.place[rows, -1]
        # an equal score only counts for a smaller id
        level = (floor + np.where(places[0] > last, 0.5, -0.5)) * 1e-6
        if self.metric == L2:
            level = np.where(level > 0, np.inf, (p_squares - level * level) / 2)
        least = level - error
        new = np.flatnonzero(np.isneginf(floor))
        if len(new):
            least[new] = -np.inf
            if rough.shape[1] > k:
                kth = -np.partition(-rough[new], k - 1, axis=1)[:, k - 1].astype(np.float64)
                step = 2e-6
                if self.metric == L2:
                    step = 2e-6 * (1 + np.sqrt(np.maximum(p_squares[new] - 2 * kth + 2 * error[new], 0)))
                least[new] = kth - 2 * error[new] - step
        # rounded down to the precision of the product, which spares a copy of all scores
        able = rough >= np.nextafter(least.astype(rough.dtype), rough.dtype.type(-np.inf))[:, None]
        if own is not None:
            able[at, own[rows[at]]] = False
        i, j = np.divmod(np.flatnonzero(able), able.shape[1])
        many = np.bincount(i, minlength=len(rows)) > max(4 * k, 32)
        found = []
        if many.any():
            offered = c if part is None else c[part]
            full = self._rounded(p[many] @ offered.T, p_squares[many][:, None], squares[None, :])
            full[~able[many]] = -np.inf
            row, col = _select_topk(-full, k)
            found.append((np.flatnonzero(many)[row], col, full[row, col]))
            few = ~many[i]
            i, j = i[few], j[few]
        # a candidate that shares several columns with a probe is offered more than once
        fresh = lambda i, j: (self.place[rows[i]] != places[j][:, None]).all(axis=1)
        if part is not None:
            new = fresh(i, j)
            i, j = i[new], j[new]
        at = j if part is None else part[j]
        found.append((i, j, self._rounded(np.einsum("ij,ij->i", p[i], c[at]), p_squares[i], squares[j])))
        i, j, score = (np.concatenate(x) for x in zip(*found))
        place = places[j].astype(np.int64)
        better = ((score > floor[i]) | ((score == floor[i]) & (place < last[i]))) & fresh(i, j)
        i, score, place = i[better], score[better], place[better]
        if not len(i):
            return
        changed = np.unique(i)
        i = np.concatenate([i, np.repeat(changed, k)])
        score = np.concatenate([score, self.score[rows[changed]].ravel()])
        place = np.concatenate([place, self.place[rows[changed]].ravel()])
        order = np.lexsort((place, -score, i))
        sizes = np.bincount(i)[changed]
        first = np.cumsum(sizes) - sizes
        kept = order[(first[:, None] + np.arange(k)).ravel()]
        self.score[rows[changed]] = score[kept].reshape(-1, k)
        self.place[rows[changed]] = place[kept].reshape(-1, k)


def block_topk(probes: DataFrame, candidates: DataFrame, k: int, metric: str,
               exclude_self: bool = False) -> DataFrame:
    """Best ``k`` candidates of each probe, from two tables of blocks (see ``pack``).

    A probe with cells meets only candidates in those cells.  For cosine, vectors of length
    zero neither find nor are found.  Returns ``(pid, rank, cid, score)``.  ``probes`` is read once per partition of ``candidates`` and the other way round.
    One task passes a block of probes by many partitions of candidates and keeps only the
    best, so what is shuffled grows with the probes, not with the number of pairs.
    """
    element = lambda df: df.schema["ids"].dataType.elementType.simpleString()
    schema = f"pid {element(probes)}, cid {element(candidates)}, score double"
    order = [("row", "ascending"), ("score", "ascending" if metric == L2 else "descending"), ("cid", "ascending")]

    def merged(held: pa.Table | None, pids: pa.Array, best: _Best, names: np.ndarray, cid_type: pa.DataType) -> pa.Table:
        """The best of ``held`` and of one more partition of candidates."""
        i, j = np.nonzero(np.isfinite(best.score) & ((best.squares > 0) | (metric != COSINE))[:, None])
        score = best.score[i, j] / 1e6
        found = pa.table({"row": i, "pid": pids.take(pa.array(i)), "cid": pa.array(names[best.place[i, j]], cid_type),
                          "score": np.abs(score) if metric == L2 else score})
        if held is None:
            return found
        found = pa.concat_tables([held, found])
        found = found.take(pc.sort_indices(found, order))
        row = found["row"].to_numpy()
        return found.filter(pa.array(np.arange(len(row)) - np.searchsorted(row, row) < k))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = part = best = held = None
        for pairs in batches:
            for row in range(pairs.num_rows):
                here = pairs["block"][row].as_py(), pairs["part"][row].as_py()
                if here != (block, part):
                    if best is not None:
                        held = merged(held, pids, best, names, cid_type)
                        if here[0] != block:
                            yield from held.select(["pid", "cid", "score"]).combine_chunks().to_batches()
                            held = None
                    block, part = here
                    pids = pairs["pids"][row].values
                    best = _Best(_matrix(pairs, row, len(pids), "probes", "probes_compressed"), k, metric)
                    wanted = pairs["wanted"][row].values
                    asked = None
                    if wanted.null_count < len(wanted):
                        asked = pc.list_parent_indices(wanted).to_numpy(), wanted.flatten().to_numpy()
                    names = np.empty(pairs["size"][row].as_py(), dtype=object)
                cids = pairs["ids"][row].values
                cid_type = cids.type
                places = np.frombuffer(pairs["places"][row].as_buffer(), np.int32)
                names[places] = cids.to_numpy(zero_copy_only=False)
                matrix = _matrix(pairs, row, len(cids))
                own = None
                if exclude_self:
                    own = pc.fill_null(pc.index_in(pids, cids), -1).to_numpy()
                if asked is None:
                    best.add(matrix, places, None, own)
                    continue
                cells = pairs["cells"][row].values.flatten().to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
                for start, end in zip(cuts[:-1], cuts[1:]):
                    rows = asked[0][asked[1] == cells[start]]
                    if len(rows):
                        inside = None if own is None else np.where((own >= start) & (own < end), own - start, -1)
                        best.add(matrix[start:end], places[start:end], rows, inside)
        if best is not None:
            held = merged(held, pids, best, names, cid_type)
            yield from held.select(["pid", "cid", "score"]).combine_chunks().to_batches()

    left = probes.select("block", F.col("ids").alias("pids"), F.col("matrix").alias("probes"),
                         F.col("compressed").alias("probes_compressed"), F.col("cells").alias("wanted"))
    # pairs come in the order of the probes' partitions, so each task gets a run of pairs with the same probes
    blocks = max(1, probes.rdd.getNumPartitions())
    tasks = blocks * _parts(TASKS_PER_CORE * probes.sparkSession.sparkContext.defaultParallelism, blocks)
    pairs = left.hint("shuffle_replicate_nl").crossJoin(
        candidates.withColumn("part", F.spark_partition_id())).coalesce(tasks)
    return merge_topk(pairs.mapInArrow(run, schema), k, metric).select("pid", "rank", "cid", "score")


def stored_blocks(vectors: DataFrame, parts: int, rows: int) -> DataFrame:
    """``pack`` with the vectors dealt evenly to ``parts`` partitions, stored, and each ``block`` numbered."""
    checkpoint_root(vectors.sparkSession)
    return pack(_dealt(vectors, parts, rows), rows, compress=True).withColumn(
        "block", F.monotonically_increasing_id()).checkpoint()


def probe_blocks(probes: DataFrame, n: int, rows: int, cand_parts: int) -> DataFrame:
    """``n`` probes (id, v, cells) in stored blocks: enough of them to keep all cores busy.

    A probe's hits are shuffled once per task that it takes part in, so there is a block for
    every task if that leaves blocks at least half full.
    """
    cores = probes.sparkSession.sparkContext.defaultParallelism
    return stored_blocks(probes, max(_parts(n, rows), min(_parts(2 * cores, cand_parts), _parts(n, _CHUNK)),
                                     min(TASKS_PER_CORE * cores, 2 * n // rows)), rows)


def merge_topk(scored: DataFrame, k: int, metric: str = DOT) -> DataFrame:
    """Best k of the per-task rows of each probe, ranked 1..k.

    Each probe has at most k rows from each task that scored it, so the window is small.
    """
    order = F.asc("score") if metric == L2 else F.desc("score")
    w = Window.partitionBy("pid").orderBy(order, F.asc("cid"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


NO_CELLS = "cast(null as array<int>) as cells"


def blocked_topk(probes: DataFrame, candidates: DataFrame, k: int, metric: str | Sequence[str] = DOT,
                 probe_id: str = "query_id", cand_id: str = "offer_id",
                 vector: str = "embedding", exclude_self: bool = False,
                 probe_block_rows: int = PROBE_BLOCK_ROWS,
                 cand_block_rows: int = CANDIDATE_BLOCK_ROWS,
                 probe_rows: int | None = None, cand_rows: int | None = None) -> DataFrame:
    """Top ``k`` candidates per probe under ``metric``.

    Returns ``(probe_id, rank, cand_id, score)``; for a list of metrics, which share the
    stored vectors, ``metric`` comes first.  Vectors must already be valid and of one
    width; for cosine, those of length zero take no part.  ``exclude_self`` skips a
    candidate whose id equals the probe's id (probes and candidates drawn from one table).
    The row counts of both sides set the number of partitions; pass them when known, else
    they are counted here.
    """
    metrics = [metric] if isinstance(metric, str) else metric
    if not metrics or any(m not in METRICS for m in metrics):
        raise ValueError(f"metric must be one of {METRICS}")
    p = probes.selectExpr(f"`{probe_id}` as id", f"`{vector}` as v", NO_CELLS)
    c = candidates.selectExpr(f"`{cand_id}` as id", f"`{vector}` as v", NO_CELLS)
    parts = _parts(c.count() if cand_rows is None else cand_rows, cand_block_rows * BLOCKS_PER_TASK)
    p = probe_blocks(p, p.count() if probe_rows is None else probe_rows, probe_block_rows, parts)
    if len(metrics) == 1 and p.rdd.getNumPartitions() == 1:
        # each candidate is read once, so it is not stored
        c = pack(_dealt(c, parts, cand_block_rows), cand_block_rows)
    else:
        c = stored_blocks(c, parts, cand_block_rows).drop("block")
    found = [block_topk(p, c, k, m, exclude_self).select(
        *([] if isinstance(metric, str) else [F.lit(m).alias("metric")]),
        F.col("pid").alias(probe_id), "rank", F.col("cid").alias(cand_id), "score") for m in metrics]
    return reduce(DataFrame.unionByName, found)


def similar_pairs(vectors: DataFrame, min_cosine: float, id_col: str = "offer_id",
                  vector: str = "embedding", block_rows: int = CANDIDATE_BLOCK_ROWS) -> DataFrame:
    """Unordered pairs ``(a < b)`` of non-zero vectors with cosine >= bound.

    Every two blocks meet once, as in ``blocked_topk``.  The output is the pair set
    itself, so a group of n identical vectors yields n(n-1)/2 rows by definition.
    """
    v = vectors.selectExpr(f"`{id_col}` as id", f"`{vector}` as v", NO_CELLS)
    tasks = math.isqrt(4 * v.sparkSession.sparkContext.defaultParallelism)
    n = v.count()
    blocks = stored_blocks(v, max(_parts(n, block_rows), min(tasks, _parts(n, _CHUNK))), block_rows).select(
        "block", "ids", "matrix", "compressed")
    id_type = vectors.schema[id_col].dataType.simpleString()

    def unit(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float64)
        return x / np.sqrt(_squares(x))[:, None]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            for row in range(pairs.num_rows):
                a_ids, b_ids = pairs["ids"][row].values, pairs["other_ids"][row].values
                a = unit(_matrix(pairs, row, len(a_ids)))
                b = unit(_matrix(pairs, row, len(b_ids), "other_matrix", "other_compressed"))
                same = pairs["block"][row].as_py() == pairs["other_block"][row].as_py()
                a32, b32 = a.astype(np.float32), b.astype(np.float32)
                least = min_cosine - 2 * (a.shape[1] + 6) * 2.0 ** -24
                for start in range(0, len(a), _CHUNK):
                    # single precision finds the rows worth a product in double
                    able = start + np.flatnonzero((a32[start:start + _CHUNK] @ b32.T).max(axis=1) >= least)
                    cosine = a[able] @ b.T
                    i, j = np.nonzero(cosine >= min_cosine)
                    similarity, i = cosine[i, j], able[i]
                    if same:
                        i, j, similarity = (x[i < j] for x in (i, j, similarity))
                    for s in range(0, len(i), 100_000):
                        cut = slice(s, s + 100_000)
                        yield pa.RecordBatch.from_arrays(
                            [a_ids.take(pa.array(i[cut])), b_ids.take(pa.array(j[cut])),
                             pa.array(np.round(similarity[cut], 6))], names=["a", "b", "similarity"])

    other = blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns))
    out = blocks.hint("shuffle_replicate_nl").join(other, F.col("block") <= F.col("other_block")).mapInArrow(
        run, f"a {id_type}, b {id_type}, similarity double").where("a <> b")
    return out.select(F.least("a", "b").alias(f"{id_col}_a"), F.greatest("a", "b").alias(f"{id_col}_b"),
                      "similarity")
