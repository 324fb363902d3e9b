"""The hand-sized fixture: store-wide, brand-wide and single-product offers.

The rows below are made up for the test; they exercise the documented edge
cases (repeated keys, retailer fill, sole candidates, ties at the threshold,
unknown and null brands, commas and quotes in names).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from offerlens.operators import categorize as cat
from offerlens.operators.offers import attach_category_ids, offer_text_ids
from offerlens.sources.tables import SCHEMAS

CATEGORIES = [
    ("c1", "Water", "Beverages"),
    ("c2", "Rice & Grains", "Pantry"),
    ("c3", "Oats, Granola, & Bars", "Pantry"),
    ("c4", "Gum", "Candy"),
    ("c5", "Candy", "Snacks"),
    ("c6", "Dairy", "Dairy"),
]
LINKS = [
    ("CORNERMART", "Candy"), ("CORNERMART", "Dairy"), ("SOLVA", "Water"),
    ("SOLVA", "Rice & Grains"), ("KIP'S", "Oats, Granola, & Bars"), ("OMNI", "Water"),
    ("OMNI", "Candy"), ("OMNI", "Gum"), ("OMNI", "Dairy"), ("OMNI", "Unlisted"),
]
OFFERS = [
    ("Spend $10 at CORNERMART", "CORNERMART", "CORNERMART"),
    ("SOLVA® sparkling water", None, "SOLVA"),
    ("SOLVA rice and water bundle", None, "SOLVA"),
    ("KIP'S granola, buy 2", "NORTHSHOP", "KIP'S"),
    ("KIP'S granola, buy 2", "SOUTHSHOP", "KIP'S"),
    ("Any OMNI item", "NORTHSHOP", "OMNI"),
    ('12" mystery deal', "NORTHSHOP", "NOBRAND"),
    ("Brandless deal", "NORTHSHOP", None),
    ("Spend $10 at CORNERMART", "CORNERMART", "CORNERMART"),
]


@pytest.fixture(scope="module")
def tables(spark):
    def frame(rows, name):
        return spark.createDataFrame([r + (i + 1,) for i, r in enumerate(rows)], SCHEMAS[name])
    return (frame(CATEGORIES, "categories"), frame(LINKS, "brand_category"),
            frame(OFFERS, "offers"))


def test_processed_offers(tables):
    _, links, offers = tables
    rows = {(r.branch, r.seq): (r.offer, r.categories, r.offer_id)
            for r in cat.categorize_offers(offers, links).collect()}
    ids = {r.offer: r.offer_id for r in offer_text_ids(offers).collect()}
    assert rows == {
        (1, 1): ("Spend $10 at CORNERMART", ["Candy", "Dairy"], ids["Spend $10 at CORNERMART"]),
        (1, 9): ("Spend $10 at CORNERMART", ["Candy", "Dairy"], ids["Spend $10 at CORNERMART"]),
        (0, 2): ("SOLVA® sparkling water", ["Water"], ids["SOLVA® sparkling water"]),
        (0, 3): ("SOLVA rice and water bundle", ["Rice & Grains", "Water"],
                 ids["SOLVA rice and water bundle"]),
        (0, 4): ("KIP'S granola, buy 2", ["Oats, Granola, & Bars"], ids["KIP'S granola, buy 2"]),
        (0, 6): ("Any OMNI item", ["Candy"], ids["Any OMNI item"]),
    }
    assert rows[(1, 1)][2] == "4a3b001aa8dbbd228eca998b8af4be5bfb66c920efccc0060baaf1a931e4a2de"


def test_scores_and_fallback(tables):
    _, links, offers = tables
    scores = {(r.offer, r.label): r.score for r in cat.score_labels(offers, links).collect()}
    assert scores[("SOLVA® sparkling water", "Water")] == pytest.approx(5 / 6)
    assert scores[("SOLVA® sparkling water", "Rice & Grains")] == pytest.approx(1 / 6)
    omni = [v for (o, _), v in scores.items() if o == "Any OMNI item"]
    assert omni == [0.2] * 5
    sets = {r.offer: (r.labels, r.fallback) for r in cat.offer_label_sets(offers, links).collect()}
    assert sets["Any OMNI item"] == (["Candy"], True)
    assert sets["KIP'S granola, buy 2"] == (["Oats, Granola, & Bars"], False)


def test_text_uses_last_rows_id(tables):
    _, _, offers = tables
    row = offer_text_ids(offers).where(F.col("offer") == "KIP'S granola, buy 2").first()
    assert row.n_rows == 2 and len(row.ids) == 2
    last = offers.where(F.col("seq") == 5).select(
        F.sha2(F.concat("offer", F.lit("-"), "retailer"), 256)).first()[0]
    assert row.offer_id == last


def test_unmatched_rows(tables):
    _, links, offers = tables
    got = {(r.seq, r.branch) for r in cat.unmatched_offers(offers, links).collect()}
    assert got == {(7, "brand"), (8, "brand")}
