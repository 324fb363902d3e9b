"""Reports on demand and corrections of requests, against plain loops."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from offerlens.operators.offers import load_offer_table
from offerlens.operators.requests import normalised_text, resolve_requests
from offerlens.plans import index, search
from offerlens.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_unmet_demand(spark, odd):
    t = Tables(spark, odd)
    best, clicked = {}, {r["query_id"] for r in t.opened_offers.collect()}
    for r in index.search_offers(spark, odd).collect():
        best[r["query_id"]] = max(r["score"], best.get(r["query_id"], -2))
    want = defaultdict(lambda: [0, 0, -2])
    for r in resolve_requests(t.requests).select("query_id", normalised_text("text").alias("text")).collect():
        if r["text"]:
            row = want[r["text"]]
            row[:] = row[0] + 1, row[1] + (r["query_id"] in clicked), max(row[2], best[r["query_id"]])
    assert _rows(search.unmet_demand(spark, odd)) == sorted(((k, *v) for k, v in want.items()), key=repr)


def test_partner_report(spark, odd):
    t = Tables(spark, odd)
    offers = {r["offer_id"]: r for r in load_offer_table(t.offers).collect()}
    asked = {r["query_id"]: r["asked_at"] for r in t.requests.collect()}
    events = [(asked[r["query_id"]], r["offer_id"], 0) for r in index.search_offers(spark, odd).collect()]
    clicks = {r["click_id"]: r for r in t.opened_offers.collect()}.values()
    events += [(r["clicked_at"], r["offer_id"], 1) for r in clicks if r["offer_id"] in offers]
    want = defaultdict(lambda: [0, 0])
    for at, offer_id, which in events:
        for kind in ("retailer", "brand"):
            if offers[offer_id][kind] is not None:
                week = at.date() - timedelta(days=at.weekday())
                want[week, kind, offers[offer_id][kind]][which] += 1
    assert _rows(search.partner_report(spark, odd)) == sorted(((*k, *v) for k, v in want.items()), key=repr)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_category_demand_reads_requests_once(spark):
    from offerlens.operators import search
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(1, ["a", "b"]), (2, ["a"]), (3, []), (4, ["a"])]
    found = spark.createDataFrame(rows, "query_id long, categories array<string>")
    once = found.mapInArrow(counted, found.schema)
    assert sorted(map(tuple, search.category_demand(once).collect())) == [("a", 3, 0.75), ("b", 1, 0.25)]
    assert read.value == len(rows)

    day = datetime(2026, 1, 5, tzinfo=timezone.utc)
    asked = spark.createDataFrame([(n, day + timedelta(days=n // 3)) for n, _ in rows], "query_id long, asked_at timestamp")
    daily = search.category_demand_daily(once, asked).collect()
    assert sorted((r.day.day, r.category, r.requests, r.share) for r in daily) == [
        (5, "a", 2, 1.0), (5, "b", 1, 0.5), (6, "a", 1, 0.5)]
    assert read.value == 2 * len(rows)
