"""Caller-supplied models run through the same distributed paths.

The models here are small fakes made up for the test; they stand in for a
sentence embedder, a zero-shot classifier and a language model.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.functions.embed import CachedEmbedder, LexicalEmbedder, PandasEmbedder, check_same_embedder
from offerlens.functions.scoring import PandasLabelScorer
from offerlens.operators import categorize as cat
from offerlens.plans import index
from offerlens.sources.tables import Tables


def _fake_embedder_loader():
    def embed(texts):
        out = np.zeros((len(texts), 8), dtype=np.float32)
        for i, t in enumerate(texts):
            out[i, len(t) % 8] = 1.0
        return out
    return embed


def _fake_scorer_loader():
    def score(texts, label_lists):
        return [[1.0 + len(set(t.lower()) & set(lab.lower())) for lab in labels]
                for t, labels in zip(texts, label_lists)]
    return score


def test_embedder_mismatch_is_an_error():
    with pytest.raises(ValueError):
        check_same_embedder(LexicalEmbedder(), {"embedder": "other", "dimension": "384"})
    with pytest.raises(ValueError):
        check_same_embedder(LexicalEmbedder(), {"embedder": "lexical-md5-384", "dimension": "8"})


def test_model_scorer_only_changes_brand_labels(spark, sf0001):
    t = Tables(spark, sf0001)
    scorer = PandasLabelScorer(_fake_scorer_loader, name="fake")
    scores = cat.score_labels(t.offers, t.brand_category, scorer)
    sums = scores.groupBy("offer").agg(F.sum("score").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    default = cat.categorize_offers(t.offers, t.brand_category)
    custom = cat.categorize_offers(t.offers, t.brand_category, scorer)
    key = ["branch", "seq", "offer", "offer_id"]
    assert sorted(tuple(r) for r in default.select(*key).collect()) == \
        sorted(tuple(r) for r in custom.select(*key).collect())
    store_d = default.where("branch = 1").select("seq", "categories").collect()
    store_c = custom.where("branch = 1").select("seq", "categories").collect()
    assert sorted(map(tuple, store_d)) == sorted(map(tuple, store_c))
    cands = {r.offer: set(r.candidates)
             for r in cat.candidate_labels(t.offers, t.brand_category).collect()}
    for r in custom.where("branch = 0").collect():
        assert r.categories and set(r.categories) <= cands[r.offer]


PROMPTS = "query_id long, prompt string, categories array<string>"


def test_model_loads_once_per_worker(spark):
    loads = spark.sparkContext.accumulator(0)

    def loader():
        loads.add(1)
        return lambda texts: np.full((len(texts), 4), os.getpid() % 2**20)

    embedder = PandasEmbedder(loader, "counted", 4)
    texts = spark.range(64).selectExpr("string(id) as text").repartition(64)
    workers = set()
    for _ in range(2):
        workers |= {r["v"][0] for r in embedder.embed(texts, "text", "v").collect()}
    assert loads.value == len(workers)


def test_cached_embedder_embeds_each_text_once(spark, sf0001, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def loader():
        def embed(texts):
            calls.add(len(texts))
            return _fake_embedder_loader()(texts)
        return embed

    plain = PandasEmbedder(_fake_embedder_loader, "org/fake", 8)
    cached = CachedEmbedder(PandasEmbedder(loader, "org/fake", 8), str(tmp_path))
    rows = spark.createDataFrame([("a",), ("bb",), ("a",), (None,), ("",)], "text string")
    want = sorted(map(str, plain.embed(rows, "text", "v").collect()))
    assert sorted(map(str, cached.embed(rows, "text", "v").collect())) == want and calls.value == 3
    assert sorted(map(str, cached.embed(rows, "text", "v").collect())) == want and calls.value == 3

    t = Tables(spark, sf0001)
    first = index.build_index(spark, sf0001, str(tmp_path / "one"), cached).count()
    texts = calls.value - 3
    assert 0 < texts <= t.offers.select("offer").distinct().count()
    assert index.build_index(spark, sf0001, str(tmp_path / "two"), cached).count() == first
    assert calls.value == texts + 3  # nothing new to embed
    index.search_offers(spark, sf0001, cached).count()
    known = calls.value
    index.search_offers(spark, sf0001, cached).count()
    assert calls.value == known
