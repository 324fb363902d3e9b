"""Ranking quality equals a plain computation over the same rankings and clicks."""

from __future__ import annotations

from math import log2

import pytest

from offerlens.plans import index, search
from offerlens.sources.tables import Tables


def test_search_quality_matches_plain_computation(spark, sf0001):
    t = Tables(spark, sf0001)
    asked = {r.query_id: r for r in index.resolve_requests(spark, sf0001).collect()}
    chosen: dict[int, set] = {}
    for r in t.opened_offers.collect():
        if r.query_id in asked:
            chosen.setdefault(r.query_id, set()).add(r.offer_id)
    expected = {}
    for name, job in (("search", index.search_offers), ("rerank", index.rerank_hits)):
        ranks: dict[int, dict] = {}
        for r in job(spark, sf0001).collect():
            ranks.setdefault(r.query_id, {})[r.offer_id] = r["rank"]
        for query, wanted in chosen.items():
            found = [rank for offer, rank in ranks.get(query, {}).items() if offer in wanted]
            best = sum(1 / log2(r + 1) for r in range(1, min(asked[query].k, len(wanted)) + 1))
            day = asked[query].asked_at.date()
            expected.setdefault((day, name), []).append(
                (len(found) / len(wanted), sum(1 / log2(r + 1) for r in found) / best))
    got = {(r.day, r.ranking): r for r in search.search_quality_daily(spark, sf0001).collect()}
    assert expected and got.keys() == expected.keys()
    for key, scores in expected.items():
        assert got[key].requests == len(scores)
        assert got[key].recall == pytest.approx(sum(s[0] for s in scores) / len(scores))
        assert got[key].ndcg == pytest.approx(sum(s[1] for s in scores) / len(scores))
