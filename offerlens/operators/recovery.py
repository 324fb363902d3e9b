"""Give categories to offers that categorising leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.scoring import DEFAULT_SCORER, LabelScorer
from offerlens.operators.categorize import LABEL_THRESHOLD, choose_labels, unmatched_offers
from offerlens.operators.offers import text_to_id
from offerlens.operators.quality import brand_key
from offerlens.session import checkpoint_root

LINKS, TAXONOMY, NONE = "links", "taxonomy", "none"


def recover_unmatched_offers(offers: DataFrame, brand_category: DataFrame, categories: DataFrame,
                             scorer: LabelScorer = DEFAULT_SCORER,
                             threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """``(seq, offer, offer_id, categories, source)`` per uncategorised offer row.

    Brands are matched to links without regard to case and outer blanks.  A
    store-wide row takes all categories linked to its brand.  A brand-specific
    text is scored against the categories linked to any of its brands (source
    'links') or, without any, against the whole taxonomy ('taxonomy').  Source
    'none' and no categories mean that nothing fits, or everything equally.
    """
    checkpoint_root(offers.sparkSession)
    rows = unmatched_offers(offers, brand_category).withColumn("brand_key", brand_key()).checkpoint()
    links = (brand_category.where("brand is not null and brand_category is not null")
             .select(brand_key().alias("brand_key"), F.col("brand_category").alias("name")).distinct())
    stores = links.groupBy("brand_key").agg(F.array_sort(F.collect_list("name")).alias("categories"))
    store_rows = rows.where("branch = 'store'").join(stores, "brand_key", "left").select(
        "seq", "offer", "categories", F.lit(LINKS).alias("source"))

    brand_rows = rows.where("branch = 'brand'")
    linked = (brand_rows.select("offer", "brand_key").distinct().join(links, "brand_key", "left")
              .groupBy("offer").agg(F.array_sort(F.collect_set("name")).alias("linked")))
    taxonomy = categories.agg(F.array_sort(F.collect_set("product_category"))).scalar()
    has_links = F.size("linked") > 0
    texts = (linked.withColumn("source", F.when(has_links, LINKS).otherwise(TAXONOMY))
             .withColumn("candidates", F.when(has_links, F.col("linked")).otherwise(taxonomy))
             .where(F.size("candidates") > 0))
    undecided = (F.col("source") == TAXONOMY) & (F.array_min("weights") == F.array_max("weights"))
    labelled = choose_labels(texts, scorer, threshold).where(~undecided).select(
        "offer", F.col("labels").alias("categories"), "source")
    found = store_rows.unionByName(
        brand_rows.select("seq", "offer").join(labelled, "offer", "left")
        .select("seq", "offer", "categories", "source"))
    return found.join(text_to_id(offers), "offer").select(
        "seq", "offer", "offer_id",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.when(F.col("categories").isNull(), NONE).otherwise(F.col("source")).alias("source"))
