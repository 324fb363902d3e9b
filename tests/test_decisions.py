"""One case per documented behaviour choice on keys, nulls, ties and text.

All rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from offerlens.functions.text import offer_id
from offerlens.operators import categorize as cat
from offerlens.operators import quality as q
from offerlens.sources.tables import SCHEMAS


def _offers(spark, rows):
    return spark.createDataFrame([r + (i + 1,) for i, r in enumerate(rows)], SCHEMAS["offers"])


def _links(spark, rows):
    return spark.createDataFrame([r + (i + 1,) for i, r in enumerate(rows)],
                                 SCHEMAS["brand_category"])


def test_unfilled_null_or_empty_retailer_hashes_as_unknown(spark):
    df = spark.createDataFrame([("x", None), ("x", ""), ("x", "Unknown"), ("x", " ")],
                               "offer string, retailer string")
    ids = [r[0] for r in df.select(offer_id("offer", "retailer")).collect()]
    assert ids[0] == ids[1] == ids[2] != ids[3]


def test_colliding_pairs_are_reported(spark):
    offers = _offers(spark, [("a-b", "c", "B"), ("a", "b-c", "B"), ("solo", "s", None)])
    problems = {(r.seq, r.problem) for r in q.validate_offers(offers).collect()}
    assert {(1, "id_collision"), (2, "id_collision"), (1, "duplicate_id"),
            (2, "duplicate_id"), (3, "null_brand")} == problems


def test_null_brand_is_specific_and_matches_null_links(spark):
    offers = _offers(spark, [("plain deal", "SHOP", None)])
    links = _links(spark, [(None, "Water"), ("SHOP", "Dairy")])
    assert cat.specific_offers(offers).count() == 1
    got = cat.candidate_labels(offers, links).collect()
    assert [(r.offer, r.candidates) for r in got] == [("plain deal", ["Water"])]


def test_repeated_candidates_count_once(spark):
    offers = _offers(spark, [("water pack", "A", "B1"), ("water pack", "C", "B2")])
    links = _links(spark, [("B1", "Water"), ("B2", "Water"), ("B2", "Snacks")])
    scores = {r.label: r.score for r in cat.score_labels(offers, links).collect()}
    assert scores == {"Water": pytest.approx(5 / 6), "Snacks": pytest.approx(1 / 6)}


def test_table_sql_is_parameterised(spark):
    from offerlens.sources.catalog import table_sql
    got = table_sql(spark, "SELECT :name AS n, :k + 1 AS k", name="it's", k=1).first()
    assert (got.n, got.k) == ("it's", 2)


def test_untrimmed_and_case_variants(spark):
    links = _links(spark, [("Acme", "Water"), ("acme ", "Water"), ("Acme", "Water")])
    offers = _offers(spark, [("x", "s", "ACME")])
    forms = {r.brand: (r.link_rows, r.offer_rows) for r in q.brand_variants(links, offers).collect()}
    assert forms == {"Acme": (2, 0), "acme ": (1, 0), "ACME": (0, 1)}
    categories = spark.createDataFrame([("c1", "Water", None, 1)], SCHEMAS["categories"])
    problems = {(r.seq, r.problem) for r in q.validate_brand_links(links, categories).collect()}
    assert problems == {(2, "untrimmed"), (3, "repeated_link")}
