"""Quality reports, profiles, taxonomy walks and catalog loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import categorize as cat
from offerlens.operators import quality as q
from offerlens.operators import requests as req
from offerlens.operators import taxonomy as tax
from offerlens.session import work_path
from offerlens.sources import catalog
from offerlens.sources.tables import Tables


def validate_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer rows breaking the offer table's rules."""
    return q.validate_offers(Tables(spark, tables_dir).offers)


def validate_brand_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand links that cannot be used as they stand."""
    t = Tables(spark, tables_dir)
    return q.validate_brand_links(t.brand_category, t.categories)


def validate_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxonomy rows with structural problems."""
    return q.validate_categories(Tables(spark, tables_dir).categories)


def brand_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand names written in several ways."""
    t = Tables(spark, tables_dir)
    return q.brand_variants(t.brand_category, t.offers)


def feed_brand_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed offers per brand and day whose brand is not written as in its links."""
    t = Tables(spark, tables_dir)
    return q.feed_brand_drift(t.offer_feed, t.brand_category)


def category_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest taxonomy name for each brand link with an unknown category."""
    t = Tables(spark, tables_dir)
    return tax.category_name_suggestions(t.brand_category, t.categories)


def retailer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer profile per retailer."""
    return q.retailer_summary(Tables(spark, tables_dir).offers)


def brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link and offer profile per brand."""
    t = Tables(spark, tables_dir)
    return q.brand_summary(t.brand_category, t.categories, t.offers)


def category_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category's ancestors and roots."""
    return tax.category_ancestors(spark, Tables(spark, tables_dir).categories)


def category_offer_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorised offers per category, rolled up the taxonomy."""
    t = Tables(spark, tables_dir)
    processed = cat.categorize_offers(t.offers, t.brand_category)
    return tax.category_offer_rollup(spark, processed, t.categories)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, time span and distinct texts per search session."""
    return req.session_summary(Tables(spark, tables_dir).requests)


def popular_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most asked normalised request texts per day."""
    return req.popular_queries(Tables(spark, tables_dir).requests)


def approx_distinct_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct request texts per day."""
    return req.approx_distinct_queries(Tables(spark, tables_dir).requests)


def approx_top_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent request texts, counted in one pass with bounded error."""
    return req.approx_top_queries(Tables(spark, tables_dir).requests)


def rebuild_catalog(spark: SparkSession, tables_dir: str, schema: str | None = None,
                    location: str | None = None) -> DataFrame:
    """Rebuild the categories, brand and offer catalog tables from scratch."""
    t = Tables(spark, tables_dir)
    if schema is None:
        location = location or work_path(spark, "catalog")
        schema = "offer_catalog_" + location.rsplit("-", 1)[-1]
    return catalog.rebuild_catalog(spark, t.categories, t.brand_category, t.offers,
                                   schema=schema, location=location)
