"""Jobs that clean, key and categorise offers from a folder of tables.

Each job takes a Spark session and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import categorize as cat
from offerlens.operators import offers as off
from offerlens.operators import recovery
from offerlens.session import work_path
from offerlens.sources.tables import Tables


def fill_retailer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers with a missing or empty retailer set to the any-retailer value."""
    return off.fill_retailer(Tables(spark, tables_dir).offers)


def offer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SHA-256 key of every offers row, on the raw retailer."""
    return off.offer_ids(Tables(spark, tables_dir).offers)


def generic_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-wide offers."""
    return off.generic_offers(Tables(spark, tables_dir).offers)


def specific_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand-specific offers."""
    return off.specific_offers(Tables(spark, tables_dir).offers)


def offer_text_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downstream id and all ids of every distinct offer text."""
    return off.offer_text_ids(Tables(spark, tables_dir).offers)


def load_offer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored offer table, one row per offer id."""
    return off.load_offer_table(Tables(spark, tables_dir).offers)


def attach_category_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand links with the taxonomy id of their category."""
    t = Tables(spark, tables_dir)
    return off.attach_category_ids(t.brand_category, t.categories)


def generic_brand_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-wide offers paired with their brand's links."""
    t = Tables(spark, tables_dir)
    return cat.generic_brand_join(t.offers, t.brand_category)


def retailer_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of each store with store-wide offers."""
    t = Tables(spark, tables_dir)
    return cat.retailer_categories(t.offers, t.brand_category)


def label_generic_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-wide offer rows labelled with their store's categories."""
    t = Tables(spark, tables_dir)
    return cat.label_generic_offers(t.offers, t.brand_category)


def specific_brand_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand-specific offers paired with their brand's links."""
    t = Tables(spark, tables_dir)
    return cat.specific_brand_join(t.offers, t.brand_category)


def candidate_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 500 joined offer-category rows in source order."""
    t = Tables(spark, tables_dir)
    return cat.candidate_cap(t.offers, t.brand_category)


def candidate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate categories per brand-specific offer text."""
    t = Tables(spark, tables_dir)
    return cat.candidate_labels(t.offers, t.brand_category)


def score_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised label scores per offer text and candidate."""
    t = Tables(spark, tables_dir)
    return cat.score_labels(t.offers, t.brand_category)


def confident_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels scoring strictly above the threshold."""
    t = Tables(spark, tables_dir)
    return cat.confident_labels(t.offers, t.brand_category)


def best_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offer text's best label."""
    t = Tables(spark, tables_dir)
    return cat.best_label(t.offers, t.brand_category)


def offer_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final label set of each brand-specific offer text."""
    t = Tables(spark, tables_dir)
    return cat.offer_label_sets(t.offers, t.brand_category)


def categorize_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Processed offers: keyed offers with their product categories.

    Reads the inputs with explicit schemas and writes four tables under
    ``out_dir`` (default: a fresh work folder): ``offers`` keyed with
    ``offer_id``, ``brand_links`` with ``category_id``, ``processed_offers``,
    and ``dropped_offers``, the rows that got no categories.  Returns the
    processed offers as written.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or work_path(spark, "categorize")
    off.keyed_offers(t.offers).write.mode("errorifexists").parquet(f"{root}/offers")
    off.attach_category_ids(t.brand_category, t.categories).write.mode(
        "errorifexists").parquet(f"{root}/brand_links")
    # computed once for both the processed offers and the dropped report
    cands = cat.candidate_labels(t.offers, t.brand_category).persist()
    store_cats = cat.retailer_categories(t.offers, t.brand_category).persist()
    try:
        cat.categorize_offers(t.offers, t.brand_category, cands=cands,
                              store_cats=store_cats).write.mode("errorifexists").parquet(
            f"{root}/processed_offers")
        cat.unmatched_offers(t.offers, t.brand_category, cands, store_cats).write.mode(
            "errorifexists").parquet(f"{root}/dropped_offers")
    finally:
        cands.unpersist()
        store_cats.unpersist()
    return spark.read.parquet(f"{root}/processed_offers")


def unmatched_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer rows that never get categories."""
    t = Tables(spark, tables_dir)
    return cat.unmatched_offers(t.offers, t.brand_category)


def recover_unmatched_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories for the offers that categorising leaves out."""
    t = Tables(spark, tables_dir)
    return recovery.recover_unmatched_offers(t.offers, t.brand_category, t.categories)
