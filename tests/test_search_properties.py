"""Search results independent of blocking; cells obey their law; recall holds."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.operators import cells
from offerlens.operators import search as srch
from offerlens.operators import vector_search as vs
from offerlens.operators.vector_search import blocked_topk
from offerlens.sources.tables import Tables


@pytest.fixture(scope="module")
def index_tables(spark, sf001):
    t = Tables(spark, sf001)
    return t.request_vectors, t.index_snapshot


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_blocking_does_not_change_results(index_tables):
    requests, index = index_tables
    probes = srch.valid_rows(requests).select("query_id", "embedding")
    cands = srch.valid_rows(index).select("offer_id", "embedding")
    whole = blocked_topk(probes, cands, 10)
    tiny = blocked_topk(probes, cands, 10, probe_block_rows=17, cand_block_rows=23)
    assert _rows(whole) == _rows(tiny)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_probes_copy_no_vectors(index_tables):
    requests, index = index_tables
    found = blocked_topk(srch.valid_rows(requests), srch.valid_rows(index), 10, probe_block_rows=17)
    # a Generate would send each probe or candidate to several places
    assert "CartesianProduct" in _plan(found) and "Generate" not in _plan(found)


@pytest.mark.parametrize("metric", ["dot", "l2"])
def test_more_candidates_send_no_more_hits(index_tables, monkeypatch, metric):
    requests, index = index_tables
    probes, cands = srch.valid_rows(requests), srch.valid_rows(index)
    sent, merge = [], vs.merge_topk

    def counted(scored, k, metric):
        sent.append(scored.count())
        return merge(scored, k, metric)

    monkeypatch.setattr(vs, "merge_topk", counted)
    monkeypatch.setattr(vs, "TASKS_PER_CORE", 0, raising=False)
    split = blocked_topk(probes, cands, 3, metric, probe_block_rows=9, cand_block_rows=1)
    assert sent == [3 * probes.count()]
    assert _rows(split) == _rows(blocked_topk(probes, cands, 3, metric))


@pytest.mark.parametrize("metric", ["dot", "cosine"])
def test_vectors_of_short_texts_score_few_pairs(monkeypatch, metric):
    rng = np.random.default_rng(3)

    def vectors(n, terms):
        x = np.zeros((n, 200), np.float32)
        np.put_along_axis(x, rng.integers(0, 199, (n, terms)), rng.integers(-1, 5, (n, terms)), axis=1)
        x[np.arange(n), rng.integers(0, 3, n)] = 1  # frequent words
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    probes, cands = vectors(300, 3), vectors(6000, 5)
    probes[0] = 0
    probes[0, 199] = 1  # shares no column with any candidate
    scored, add = [], vs._Best._add

    def counted(self, c, squares, wide, length, places, rows, own, part=None):
        scored.append(len(rows) * len(c if part is None else part))
        add(self, c, squares, wide, length, places, rows, own, part)

    monkeypatch.setattr(vs._Best, "_add", counted)
    best = vs._Best(probes, 10, metric)
    for start in range(0, 6000, 2000):
        best.add(cands[start:start + 2000], np.arange(start, start + 2000, dtype=np.int32))
    unit = lambda x: x.astype(float) / (np.linalg.norm(x.astype(float), axis=1)[:, None] if metric == "cosine" else 1)
    score = np.rint(unit(probes) @ unit(cands).T * 1e6)
    want = np.argsort(-score, axis=1, kind="stable")[:, :10]
    assert (best.place == want).all()
    assert (best.score == np.take_along_axis(score, want, axis=1)).all()
    assert sum(scored) < 0.3 * score.size


def _stored(spark, values) -> int:
    """Bytes of the matrices that are stored for 2,000 vectors of these values."""
    v = F.transform(F.sequence(F.lit(1), F.lit(64)), lambda i: values(F.xxhash64("id", i)).cast("float"))
    vectors = spark.range(2000).select("id", v.alias("v"), F.expr(vs.NO_CELLS))
    return vs.stored_blocks(vectors, 2, 500).agg(F.sum(F.length("matrix"))).first()[0]


def test_few_different_values_are_stored_small(spark):
    assert _stored(spark, lambda h: F.pmod(h, F.lit(100)) / 1000) < 2000 * 64 * 4 / 3


def test_many_different_values_are_stored_once(spark):
    assert _stored(spark, lambda h: h / 1e19) < 2000 * 64 * 4 * 1.2


def test_stored_vectors_keep_their_bits(spark):
    rows = [(n, [float(np.float32(x)) for x in (-0.0, 1e-45, 0.1 * n, -3e38)], None) for n in range(300)]
    vectors = spark.createDataFrame(rows, "id long, v array<float>, cells array<int>")
    found = {}
    for block in vs.stored_blocks(vectors, 3, 70).toArrow().to_batches():
        for row in range(block.num_rows):
            ids = block["ids"][row].as_py()
            found |= {n: x.tobytes() for n, x in zip(ids, vs._matrix(block, row, len(ids)))}
    assert found == {n: np.array(v, np.float32).tobytes() for n, v, _ in rows}


def test_metrics_share_the_stored_vectors(index_tables, monkeypatch):
    requests, index = index_tables
    stored, store = [], vs.stored_blocks
    monkeypatch.setattr(vs, "stored_blocks", lambda *a: stored.append(1) or store(*a))
    together = _rows(srch.metric_topk(requests, index))
    assert len(stored) == 2
    alone = [(m, *r) for m in vs.METRICS for r in srch.vector_topk(requests, index, metric=m).collect()]
    assert together == sorted(alone)


def test_cosine_leaves_out_vectors_of_length_zero(spark):
    rows = [(1, [0.0, 0.0]), (2, [3.0, 0.0]), (3, [1.0, 1.0]), (4, [0.0, -2.0])]
    v = spark.createDataFrame(rows, "query_id long, embedding array<float>")
    found = blocked_topk(v, v.withColumnRenamed("query_id", "offer_id"), 2, "cosine", exclude_self=True)
    assert _rows(found) == [(2, 1, 3, 0.707107), (2, 2, 4, 0.0), (3, 1, 2, 0.707107), (3, 2, 4, -0.707107),
                            (4, 1, 2, 0.0), (4, 2, 3, -0.707107)]


def test_l2_blocking_and_ties(index_tables):
    requests, index = index_tables
    probes = srch.valid_rows(requests).select("query_id", "embedding")
    # every candidate twice under another id: ties must go to the smaller id
    cands = srch.valid_rows(index).select("offer_id", "embedding")
    doubled = cands.unionByName(cands.select(F.concat("offer_id", F.lit("~")).alias("offer_id"),
                                             "embedding"))
    got = blocked_topk(probes, doubled, 6, "l2", cand_block_rows=50).toPandas()
    for _, g in got.groupby("query_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        pairs = list(zip(g["score"], g["offer_id"]))
        assert pairs == sorted(pairs)


def test_neighbors_exclude_self(spark, sf001):
    got = srch.vector_neighbors(Tables(spark, sf001).index_snapshot)
    assert got.where(F.col("offer_id") == F.col("neighbor_id")).count() == 0


def test_cells_law(index_tables):
    vectors = srch.valid_rows(index_tables[1]).select("offer_id", "embedding")
    assigned, _, _ = cells.assign_cells(vectors, settled=True)
    pdf = assigned.toPandas()
    x = np.stack(pdf["embedding"].to_numpy()).astype(np.float64)
    labels = pdf["cell"].to_numpy()
    assert len(set(labels)) <= 64 and labels.min() >= 0 and labels.max() < 64
    keys = np.unique(labels)
    means = np.stack([x[labels == c].mean(axis=0) for c in keys])
    dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(x)), np.searchsorted(keys, labels)]
    assert np.all(own <= dist.min(axis=1) * (1 + 1e-6) + 1e-12)


def test_near_duplicates_brute_force(spark, sf001):
    index = Tables(spark, sf001).index_snapshot
    got = {(r.offer_id_a, r.offer_id_b) for r in srch.near_duplicate_vectors(index).collect()}
    pdf = srch.valid_rows(index).select("offer_id", "embedding").toPandas()
    x = np.stack(pdf["embedding"].to_numpy()).astype(np.float64)
    norm = np.linalg.norm(x, axis=1)
    keep = norm > 0
    x, ids = x[keep] / norm[keep, None], pdf["offer_id"].to_numpy()[keep]
    sim = x @ x.T
    want = {(min(ids[i], ids[j]), max(ids[i], ids[j]))
            for i, j in zip(*np.nonzero(sim >= 0.999)) if i != j}
    assert got == want
