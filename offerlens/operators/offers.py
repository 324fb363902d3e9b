"""Cleaning and keying of offers and brand links.

Offers are keyed by a hash of their text and retailer.  Downstream jobs look
ids up by offer *text*, and a text sold at several retailers has several
ids; the id a text uses downstream is the id of its last row in source
order (``seq``), while every id is kept for reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import filled_retailer, offer_id, too_long


def fill_retailer(offers: DataFrame) -> DataFrame:
    """Replace a null or empty retailer by 'not retailer specific'.

    Blanks-only or padded retailers are kept exactly as written.
    """
    return offers.withColumn("retailer", filled_retailer("retailer"))


def offer_ids(offers: DataFrame) -> DataFrame:
    """``(seq, offer_id)`` for every offers row, hashed on the raw retailer."""
    return offers.select("seq", offer_id("offer", "retailer").alias("offer_id"))


def keyed_offers(offers: DataFrame) -> DataFrame:
    """Offers with the retailer filled and ``offer_id`` hashed on it."""
    return fill_retailer(offers).withColumn("offer_id", offer_id("offer", "retailer"))


def is_store_wide() -> F.Column:
    """A store-wide offer names its store as the brand (exact match)."""
    return F.coalesce(F.col("retailer") == F.col("brand"), F.lit(False))


def generic_offers(offers: DataFrame) -> DataFrame:
    """Store-wide offers: filled retailer equals brand exactly."""
    return fill_retailer(offers).where(is_store_wide())


def specific_offers(offers: DataFrame) -> DataFrame:
    """Every offer that is not store-wide, null brands included."""
    return fill_retailer(offers).where(~is_store_wide())


def offer_text_ids(offers: DataFrame) -> DataFrame:
    """One row per distinct text: its downstream id and all its ids.

    ``offer_id`` is the id of the text's row with the largest ``seq``;
    ``ids`` the sorted distinct ids of all its rows.  The aggregate is
    combined map-side, so a text repeated on many rows shuffles one partial
    row per task, and the id list is bounded by the retailers carrying it.
    """
    keyed = keyed_offers(offers)
    return keyed.groupBy("offer").agg(
        F.max_by("offer_id", "seq").alias("offer_id"),
        F.array_sort(F.collect_set("offer_id")).alias("ids"),
        F.count(F.lit(1)).alias("n_rows"))


def text_to_id(offers: DataFrame) -> DataFrame:
    """``(offer, offer_id)``: the single id each text uses downstream."""
    return keyed_offers(offers).groupBy("offer").agg(
        F.max_by("offer_id", "seq").alias("offer_id"))


def load_offer_table(offers: DataFrame) -> DataFrame:
    """The stored offer table: one row per id, last row by ``seq`` wins.

    Rows with a value over 1,000 code points are left out before the
    choice, as the catalog would reject them.
    """
    keyed = keyed_offers(offers).where(~too_long("offer", "retailer", "brand"))
    last = F.max_by(F.struct("offer", "retailer", "brand", "seq"), "seq")
    return (keyed.groupBy("offer_id").agg(last.alias("r"))
            .select("offer_id", "r.offer", "r.retailer", "r.brand", "r.seq"))


def attach_category_ids(brand_category: DataFrame, categories: DataFrame) -> DataFrame:
    """Give each brand link the id of the category with exactly its name.

    When several taxonomy rows share a name the one with the largest
    ``seq`` wins; unknown or null names get a null id.  The taxonomy side
    is reduced to one row per name first, so the left join cannot multiply
    links, and it is small enough for adaptive execution to broadcast.
    """
    ids = categories.groupBy("product_category").agg(
        F.max_by("category_id", "seq").alias("category_id"))
    joined = brand_category.join(
        ids, brand_category["brand_category"] == ids["product_category"], "left")
    return joined.select("brand", "brand_category", "category_id", brand_category["seq"])
