"""Hand-off files, set text, the vector table and the catalog tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.text import format_category_set, parse_category_set
from offerlens.plans import quality
from offerlens.sources import catalog
from offerlens.sources.tables import Tables

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
# awkward values made up for the test: quotes, commas, line breaks, blanks
AWKWARD = [(1, 'say "hi", then go'), (2, "two\nlines"), (3, "  padded  "), (4, ""),
           (5, None), (6, "12\" deal, ®, café 🎉"), (7, "'single'")]


def test_set_text_round_trip(spark):
    lists = [(["Water"],), (["Oats, Granola, & Bars", "Candy"],), (["Kip's", "Dairy"],),
             ([],), (None,)]
    df = spark.createDataFrame(lists, "c array<string>")
    out = df.select("c", format_category_set("c").alias("t")).select(
        "c", "t", parse_category_set("t").alias("back")).collect()
    texts = [r.t for r in out]
    assert texts == ["{'Water'}", "{'Candy', 'Oats, Granola, & Bars'}",
                     "{'Dairy', \"Kip's\"}", "set()", None]
    for r in out:
        assert r.back == (sorted(set(r.c)) if r.c is not None else None)
    assert spark.range(1).select(parse_category_set(F.lit("{}"))).first()[0] == []


def test_rebuild_catalog_counts_and_rerun(spark, sf001):
    location = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "db")
    counts = {r.table_name: (r.rows_written, r.rows_rejected)
              for r in quality.rebuild_catalog(spark, sf001, "catalog_test", location).collect()}
    again = {r.table_name: (r.rows_written, r.rows_rejected)
             for r in quality.rebuild_catalog(spark, sf001, "catalog_test", location).collect()}
    assert counts == again
    sizes = {"categories": "categories", "brand": "brand_category", "offer": "offers"}
    for name, source in sizes.items():
        total = spark.read.parquet(os.path.join(sf001, f"{source}.parquet")).count()
        assert sum(counts[name]) == total
    offers = spark.table("catalog_test.offer")
    assert offers.where(F.col("brand") == "nan").count() == 0
    assert offers.groupBy("offer_id").count().where("count > 1").count() == 0


def test_stopped_rebuild_leaves_the_old_catalog(spark, sf0001, tmp_path, monkeypatch):
    t, schema = Tables(spark, sf0001), "catalog_stopped"
    rebuild = lambda offers: catalog.rebuild_catalog(
        spark, t.categories, t.brand_category, offers, schema, str(tmp_path / "db"))
    state = lambda: [spark.table(f"{schema}.{name}").count() for name in (*catalog.TABLE_COLUMNS, "quarantine")]
    rebuild(t.offers)
    before = state()
    failing = t.offers.withColumn("brand", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        rebuild(failing)  # categories and links are loaded by then
    assert state() == before
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rebuild(t.offers.limit(10))  # everything is loaded by then
    assert state() == before
    rebuild(t.offers.limit(10))
    assert state()[2] <= 10 and state()[0] == before[0]


def test_flatten_matches(spark):
    from offerlens.operators.search import flatten_matches
    responses = spark.createDataFrame(
        [(1, [("a", 0.9, {"Categories": "{'Water'}"}), ("b", 0.5, {"Categories": None})])],
        "query_id long, matches array<struct<id string, score double, "
        "metadata map<string,string>>>")
    got = [tuple(r) for r in flatten_matches(responses).collect()]
    assert got == [(1, 1, "a", 0.9, ["Water"]), (1, 2, "b", 0.5, None)]


def test_stringify_columns_keeps_nulls(spark):
    from offerlens.functions.text import stringify_columns
    df = spark.createDataFrame([(1, None, 2.5)], "a long, b string, c double")
    assert tuple(stringify_columns(df).first()) == ("1", None, "2.5")
