"""Data-quality reports and profiles of offers, brand links and categories.

Each validator returns one row per (row, problem) so a report can be
filtered, counted or joined back to the source by its ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.text import filled_retailer, is_blank_or_null, offer_id, too_long
from offerlens.operators.requests import utc_day

# Leading or trailing white space.
EDGE_SPACE = r"(?U)^\s|\s$"


def _untrimmed(*cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c).rlike(EDGE_SPACE), F.lit(False))
    return cond


def _problems(df: DataFrame, keys: list[str], checks: list[tuple[str, Column]]) -> DataFrame:
    """Explode the named checks that hold into ``(keys..., problem)`` rows."""
    arr = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                   lambda x: x.isNotNull())
    return df.select(*keys, F.explode(arr).alias("problem"))


def validate_offers(offers: DataFrame) -> DataFrame:
    """Offer rows breaking the offer table's rules, one row per problem.

    ``duplicate_id``: another row has the same id; ``id_collision``: the id
    group holds more than one distinct (offer, filled retailer) pair;
    ``too_long``: a value over 1,000 code points; ``null_brand``.
    Group statistics are aggregated per id and joined back, so a repeated
    id is counted map-side rather than gathered into one window.
    """
    keyed = offers.select("offer", filled_retailer("retailer").alias("retailer"), "brand", "seq")
    keyed = keyed.withColumn("offer_id", offer_id("offer", "retailer"))
    stats = keyed.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offer", "retailer").alias("pairs"))
    checked = keyed.join(stats, "offer_id", "inner")
    return _problems(checked, ["seq", "offer_id"], [
        ("too_long", too_long("offer", "retailer", "brand")),
        ("duplicate_id", F.col("rows") > 1),
        ("id_collision", F.col("pairs") > 1),
        ("null_brand", F.col("brand").isNull()),
    ])


def validate_brand_links(brand_category: DataFrame, categories: DataFrame) -> DataFrame:
    """Brand links that cannot be used as they stand, one row per problem."""
    names = categories.select(F.col("product_category").alias("known")).distinct()
    first = (brand_category.where(F.col("brand").isNotNull() & F.col("brand_category").isNotNull())
             .groupBy("brand", "brand_category").agg(F.min("seq").alias("first_seq")))
    checked = (brand_category
               .join(names, brand_category["brand_category"] == names["known"], "left")
               .join(first, ["brand", "brand_category"], "left"))
    return _problems(checked, ["seq", "brand", "brand_category"], [
        ("null_brand", F.col("brand").isNull()),
        ("null_category", F.col("brand_category").isNull()),
        ("unknown_category", F.col("brand_category").isNotNull() & F.col("known").isNull()),
        ("repeated_link", F.coalesce(F.col("seq") > F.col("first_seq"), F.lit(False))),
        ("untrimmed", _untrimmed("brand", "brand_category")),
        ("too_long", too_long("brand", "brand_category")),
    ])


def validate_categories(categories: DataFrame) -> DataFrame:
    """Taxonomy rows with structural problems, one row per problem."""
    names = categories.select(F.col("product_category").alias("parent_row")).distinct()
    by_name = categories.groupBy("product_category").agg(F.count(F.lit(1)).alias("name_rows"))
    by_id = categories.groupBy("category_id").agg(F.count(F.lit(1)).alias("id_rows"))
    checked = (categories
               .join(names, categories["is_child_category_to"] == names["parent_row"], "left")
               .join(by_name, "product_category", "left")
               .join(by_id, "category_id", "left"))
    parent = F.col("is_child_category_to")
    return _problems(checked, ["seq", "category_id"], [
        ("self_parent", F.coalesce(parent == F.col("product_category"), F.lit(False))),
        ("null_parent", parent.isNull()),
        ("orphan_parent", parent.isNotNull() & F.col("parent_row").isNull()),
        ("repeated_name", F.col("name_rows") > 1),
        ("untrimmed", _untrimmed("product_category", "is_child_category_to")),
        ("duplicate_id", F.col("id_rows") > 1),
        ("too_long", too_long("category_id", "product_category", "is_child_category_to")),
    ])


def brand_key(brand: str = "brand") -> Column:
    """Brand without surrounding white space, lower-cased (full Unicode rules)."""
    return F.lower(F.regexp_replace(F.col(brand), r"(?U)^\s+|\s+$", ""))


def brand_variants(brand_category: DataFrame, offers: DataFrame) -> DataFrame:
    """Brand keys written in several ways, one row per written form.

    Counts are aggregated per written form first, so the hot brands of the
    offers table reduce map-side to one row per form before any join.
    """
    links = (brand_category.where(F.col("brand").isNotNull()).groupBy("brand")
             .agg(F.count(F.lit(1)).alias("link_rows")))
    offer_rows = (offers.where(F.col("brand").isNotNull()).groupBy("brand")
                  .agg(F.count(F.lit(1)).alias("offer_rows")))
    forms = (links.join(offer_rows, "brand", "full_outer")
             .select("brand", F.coalesce("link_rows", F.lit(0)).alias("link_rows"),
                     F.coalesce("offer_rows", F.lit(0)).alias("offer_rows"))
             .withColumn("brand_key", brand_key()))
    w = Window.partitionBy("brand_key")
    return (forms.withColumn("forms", F.count(F.lit(1)).over(w)).where(F.col("forms") > 1)
            .select("brand_key", "brand", "link_rows", "offer_rows"))


def feed_brand_drift(feed: DataFrame, brand_category: DataFrame) -> DataFrame:
    """Per brand and UTC day of arrival, feed offers whose brand differs from its link form.

    The link form is the way most of a brand's links write it.  The feed is
    counted per written form before the join, so a hot brand is a few rows there.
    """
    forms = (brand_category.where("brand is not null").groupBy("brand").agg(F.count("*").alias("n"))
             .groupBy(brand_key().alias("brand_key"))
             .agg(F.min(F.struct(-F.col("n"), "brand"))["brand"].alias("link_form")))
    written = (feed.dropDuplicates(["event_id"]).where(~is_blank_or_null("offer") & F.col("brand").isNotNull())
               .groupBy("brand", utc_day("arrived_at").alias("day")).agg(F.count("*").alias("n"))
               .withColumn("brand_key", brand_key()))
    return (written.join(forms, "brand_key").groupBy("brand_key", "day", "link_form")
            .agg(F.sum("n").alias("offers"),
                 F.sum(F.when(F.col("brand") != F.col("link_form"), F.col("n")).otherwise(0)).alias("drifted"))
            .select("brand_key", "day", "link_form", "offers", "drifted"))


def retailer_summary(offers: DataFrame) -> DataFrame:
    """Per filled retailer: rows, distinct texts, store-wide rows, brands, long rows.

    Distinct counts are planned by Spark as a first aggregation on
    (retailer, value), which spreads a hot retailer over many tasks.
    """
    f = offers.select("offer", filled_retailer("retailer").alias("retailer"), "brand")
    return f.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("offer_rows"),
        F.countDistinct("offer").alias("distinct_offers"),
        F.count(F.when(F.col("retailer") == F.col("brand"), 1)).alias("store_rows"),
        F.countDistinct("brand").alias("brands"),
        F.count(F.when(too_long("offer", "retailer", "brand"), 1)).alias("long_rows"))


def brand_summary(brand_category: DataFrame, categories: DataFrame, offers: DataFrame) -> DataFrame:
    """Per brand: links, distinct categories, unknown categories, offer and store rows."""
    names = categories.select(F.col("product_category").alias("known")).distinct()
    links = brand_category.where(F.col("brand").isNotNull())
    link_stats = links.groupBy("brand").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("brand_category").alias("categories"))
    unknown = (links.where(F.col("brand_category").isNotNull())
               .join(names, links["brand_category"] == names["known"], "left_anti")
               .groupBy("brand").agg(F.countDistinct("brand_category").alias("unknown")))
    offer_stats = (offers.where(F.col("brand").isNotNull())
                   .select("brand", filled_retailer("retailer").alias("retailer"))
                   .groupBy("brand").agg(
                       F.count(F.lit(1)).alias("offer_rows"),
                       F.count(F.when(F.col("retailer") == F.col("brand"), 1)).alias("store_rows")))
    out = (link_stats.join(unknown, "brand", "left")
           .join(offer_stats, "brand", "full_outer"))
    return out.select("brand", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                 ("links", "categories", "unknown", "offer_rows", "store_rows")])


__all__ = ["validate_offers", "validate_brand_links", "validate_categories",
           "brand_variants", "retailer_summary", "brand_summary"]
