"""Request-log profiles against plain-Python versions of their definitions."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from offerlens.operators import requests as req
from offerlens.sources.tables import Tables


def _norm(text):
    t = unicodedata.normalize("NFKC", text).lower()
    return re.sub(r"\s+", " ", t).strip(" ")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def log(request, spark):
    folder = request.getfixturevalue(request.param)
    requests = Tables(spark, folder).requests
    rows = {r.query_id: r for r in requests.collect()}
    return requests, list(rows.values())


def _texts(rows):
    for r in rows:
        text = r.preset if r.query in (None, "") else r.query
        yield r, _norm(text)


def test_popular_queries(log):
    requests, rows = log
    per_day = defaultdict(Counter)
    for r, t in _texts(rows):
        if t:
            per_day[r.asked_at.date()][t] += 1
    want = set()
    for day, counts in per_day.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(day, i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    got = {(r.day, r.rank, r.text, r.requests) for r in req.popular_queries(requests).collect()}
    assert got == want


def test_session_summary(log):
    requests, rows = log
    sessions = defaultdict(list)
    for r, t in _texts(rows):
        if r.session_id is not None:
            sessions[r.session_id].append((r, t))
    want = {(s, len(v), min(r.asked_at for r, _ in v), max(r.asked_at for r, _ in v),
             len({t for _, t in v if t})) for s, v in sessions.items()}
    got = {tuple(r) for r in req.session_summary(requests).collect()}
    assert got == want


def test_approx_distinct_within_bound(log):
    requests, rows = log
    exact = defaultdict(set)
    for r, t in _texts(rows):
        if t:
            exact[r.asked_at.date()].add(t)
    got = {r.day: r.distinct_texts for r in req.approx_distinct_queries(requests).collect()}
    assert set(got) == set(exact)
    for day, texts in exact.items():
        assert abs(got[day] - len(texts)) <= 0.05 * len(texts)


def test_approx_top_queries_bounds(log):
    requests, rows = log
    counts = Counter(t for _, t in _texts(rows) if t)
    n = sum(counts.values())
    got = req.approx_top_queries(requests).collect()
    assert len(got) <= 20
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert [(-r.requests, r.text) for r in got] == sorted((-r.requests, r.text) for r in got)
    reported = {r.text: r.requests for r in got}
    for text, c in counts.items():
        if c > n / 20:
            assert text in reported
    for text, c in reported.items():
        assert abs(c - counts[text]) <= n / 1000
