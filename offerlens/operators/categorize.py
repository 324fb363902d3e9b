"""Give every offer its product categories.

Two branches, as the offer service defines them:

* store-wide offers (retailer equals brand) take every category their store's
  own brand is linked to;
* brand-specific offers take the labels a scorer picks among the categories
  of their brand: labels whose normalised score is strictly above the
  threshold, else the single best label.

Labelling is done once per distinct offer text, with candidates pooled over
all rows of the text.  Scores are computed inside one row per text from its
candidate array, so scoring needs no extra shuffle, and a text repeated on
many rows is reduced map-side before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.scoring import DEFAULT_SCORER, LabelScorer
from offerlens.operators.offers import (
    fill_retailer, generic_offers, specific_offers, text_to_id)

# Labels must score strictly above this to be chosen.
LABEL_THRESHOLD = 0.20
# Joined rows the original labelling step classified.
CANDIDATE_CAP = 500

_JOIN_COLS = ["offer", "retailer", "brand", "brand_category", "offer_seq", "link_seq"]


def _brand_links(brand_category: DataFrame) -> DataFrame:
    return brand_category.select(
        F.col("brand").alias("link_brand"), "brand_category",
        F.col("seq").alias("link_seq"))


def generic_brand_join(offers: DataFrame, brand_category: DataFrame) -> DataFrame:
    """Every store-wide offer paired with each link of its brand (exact match)."""
    gen = generic_offers(offers)
    links = _brand_links(brand_category)
    joined = gen.join(links, gen["brand"] == links["link_brand"], "inner")
    return joined.select(*[c if c != "offer_seq" else F.col("seq").alias("offer_seq")
                           for c in _JOIN_COLS])


def retailer_categories(offers: DataFrame, brand_category: DataFrame) -> DataFrame:
    """Distinct categories linked to each store that has store-wide offers.

    Equal to grouping the store-wide join by retailer, but computed from the
    distinct stores instead: the link table is semi-joined to them, so the
    offers are never multiplied by their links and a hot store contributes
    one key, not its row count.
    """
    stores = generic_offers(offers).select(F.col("retailer").alias("store")).distinct()
    links = brand_category.where(F.col("brand_category").isNotNull())
    linked = links.join(stores, links["brand"] == stores["store"], "left_semi")
    return (linked.groupBy(F.col("brand").alias("retailer"))
            .agg(F.array_sort(F.collect_set("brand_category")).alias("categories")))


def label_generic_offers(offers: DataFrame, brand_category: DataFrame,
                         store_cats: DataFrame | None = None) -> DataFrame:
    """Each store-wide offer row with all of its store's categories.

    The categories, one row per store, are spread anew before the join: adaptive
    execution splits a hot store only if both sides are shuffled for the join itself.
    """
    cats = store_cats if store_cats is not None else retailer_categories(offers, brand_category)
    cats = cats.repartition("categories")
    return (generic_offers(offers).join(cats, "retailer", "inner")
            .select("offer", "categories", "seq"))


def specific_brand_join(offers: DataFrame, brand_category: DataFrame) -> DataFrame:
    """Every brand-specific offer paired with each link of its brand.

    Brands match exactly, and a null brand matches a null brand.  This is the
    full many-to-many pairing; hot brands are split by adaptive skew-join
    handling rather than capped.
    """
    spec = specific_offers(offers)
    links = _brand_links(brand_category)
    joined = spec.join(links, spec["brand"].eqNullSafe(links["link_brand"]), "inner")
    return joined.select(*[c if c != "offer_seq" else F.col("seq").alias("offer_seq")
                           for c in _JOIN_COLS])


def candidate_cap(offers: DataFrame, brand_category: DataFrame,
                  n: int = CANDIDATE_CAP) -> DataFrame:
    """The first ``n`` rows of the brand-specific join in source order.

    Reproduces the original labelling input, which classified only the first
    500 joined rows; the limit is the feature here.  An offer with a link gives
    at least one row, so no more than the first ``n`` such offers are joined.
    """
    linked = brand_category.select(F.col("brand").alias("link_brand")).distinct()
    first = specific_offers(offers).join(linked, F.col("brand").eqNullSafe(F.col("link_brand")), "left_semi") \
        .orderBy("seq").limit(n)
    return specific_brand_join(first, brand_category).orderBy("offer_seq", "link_seq").limit(n)


def candidate_labels(offers: DataFrame, brand_category: DataFrame) -> DataFrame:
    """Distinct non-null candidate categories per brand-specific offer text.

    Offers are first reduced to distinct (text, brand) pairs with their smallest
    ``seq``, and links to one list of categories per brand, so a brand's pairs are
    never multiplied by its links.  The lists are spread anew before the join, as
    in ``label_generic_offers``.  The result equals pooling the full join per text.
    """
    spec = specific_offers(offers)
    pairs = spec.groupBy("offer", "brand").agg(F.min("seq").alias("first_seq"))
    links = _brand_links(brand_category).groupBy("link_brand").agg(
        F.collect_set("brand_category").alias("linked")).repartition("linked")
    joined = pairs.join(links, pairs["brand"].eqNullSafe(links["link_brand"]), "inner")
    return (joined.groupBy("offer")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("linked")))).alias("candidates"),
                 F.min("first_seq").alias("first_seq"))
            .where(F.size("candidates") > 0))


def _weighted(cands: DataFrame, scorer: LabelScorer) -> DataFrame:
    """Adds ``weights`` (aligned with ``candidates``) and their ``total``."""
    w = scorer.weights(cands, "offer", "candidates", "weights")
    return w.withColumn(
        "total", F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x.cast("double")))


def _scored_pairs(cands: DataFrame, scorer: LabelScorer) -> DataFrame:
    w = _weighted(cands, scorer)
    pair = F.explode(F.arrays_zip(F.col("candidates").alias("label"),
                                  F.col("weights").alias("weight")))
    return (w.select("offer", "total", pair.alias("p"))
            .select("offer", F.col("p.label").alias("label"),
                    (F.col("p.weight").cast("double") / F.col("total")).alias("score")))


def score_labels(offers: DataFrame, brand_category: DataFrame,
                 scorer: LabelScorer = DEFAULT_SCORER) -> DataFrame:
    """``(offer, label, score)``: each text against each of its candidates.

    Scores are the scorer's weights normalised per text, so they sum to one
    and a sole candidate scores one.
    """
    return _scored_pairs(candidate_labels(offers, brand_category), scorer)


def confident_labels(offers: DataFrame, brand_category: DataFrame,
                     scorer: LabelScorer = DEFAULT_SCORER,
                     threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Labels scoring strictly above the threshold."""
    return score_labels(offers, brand_category, scorer).where(F.col("score") > threshold)


def best_label(offers: DataFrame, brand_category: DataFrame,
               scorer: LabelScorer = DEFAULT_SCORER) -> DataFrame:
    """Each text's highest-scoring label; ties go to the smallest label."""
    return (_choose(candidate_labels(offers, brand_category), scorer, LABEL_THRESHOLD)
            .select("offer", F.col("best.label").alias("label"),
                    F.col("best.score").alias("score")))


def _choose(cands: DataFrame, scorer: LabelScorer, threshold: float) -> DataFrame:
    """Per text: the best (label, score) and the sorted confident labels."""
    w = _weighted(cands, scorer)
    scored = F.transform(
        F.arrays_zip(F.col("candidates").alias("label"), F.col("weights").alias("weight")),
        lambda p: F.struct(p["label"].alias("label"),
                           (p["weight"].cast("double") / F.col("total")).alias("score")))
    w = w.withColumn("scored", scored)
    # best: highest score, then smallest label
    best = F.array_sort(
        "scored",
        lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1)
        .when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1).otherwise(0))
    confident = F.array_sort(F.transform(
        F.filter("scored", lambda s: s["score"] > threshold), lambda s: s["label"]))
    return (w.withColumn("best", F.get(best, F.lit(0)))
            .withColumn("confident", confident))


def offer_label_sets(offers: DataFrame, brand_category: DataFrame,
                     scorer: LabelScorer = DEFAULT_SCORER,
                     threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Final labels per brand-specific text, with the best-label fallback."""
    return choose_labels(candidate_labels(offers, brand_category), scorer, threshold).select(
        "offer", "labels", "fallback")


def choose_labels(cands: DataFrame, scorer: LabelScorer, threshold: float) -> DataFrame:
    """Adds each text's final ``labels`` and whether they are the ``fallback``.

    ``cands`` has ``offer`` and its ``candidates``, which must not be empty.
    """
    fallback = F.size("confident") == 0
    return (_choose(cands, scorer, threshold).withColumn("fallback", fallback)
            .withColumn("labels", F.when(F.col("fallback"), F.array(F.col("best.label")))
                        .otherwise(F.col("confident"))))


def categorize_offers(offers: DataFrame, brand_category: DataFrame,
                      scorer: LabelScorer = DEFAULT_SCORER,
                      threshold: float = LABEL_THRESHOLD,
                      cands: DataFrame | None = None,
                      store_cats: DataFrame | None = None) -> DataFrame:
    """Raw offers and brand links to processed offers.

    Output ``(offer, categories, offer_id, branch, seq)``: one row per
    brand-specific text (branch 0, ``seq`` its first joined row) and one per
    store-wide row (branch 1, its own ``seq``).  ``offer_id`` is the id the
    text uses downstream: that of its last row by ``seq``.  Categories are
    sorted, distinct and never empty; uncategorised offers are dropped (see
    ``unmatched_offers``).  ``cands`` and ``store_cats`` take already
    computed ``candidate_labels`` and ``retailer_categories`` when a job
    shares them with other outputs.
    """
    if cands is None:
        cands = candidate_labels(offers, brand_category)
    store = label_generic_offers(offers, brand_category, store_cats).select(
        "offer", "categories", F.lit(1).alias("branch"), "seq")
    brand = choose_labels(cands, scorer, threshold).select(
        "offer", F.col("labels").alias("categories"), F.lit(0).alias("branch"),
        F.col("first_seq").alias("seq"))
    ids = text_to_id(offers)
    return (brand.unionByName(store).join(ids, "offer", "inner")
            .select("offer", "categories", "offer_id", "branch", "seq"))


def unmatched_offers(offers: DataFrame, brand_category: DataFrame,
                     cands: DataFrame | None = None,
                     store_cats: DataFrame | None = None) -> DataFrame:
    """Offer rows that never get categories, so are never indexed.

    A store-wide row whose store has no categories (``branch`` 'store'), or a
    brand-specific row whose text has no candidates (``branch`` 'brand').
    """
    if store_cats is None:
        store_cats = retailer_categories(offers, brand_category)
    if cands is None:
        cands = candidate_labels(offers, brand_category)
    stores = store_cats.select("retailer")
    texts = cands.select("offer")
    filled = fill_retailer(offers)
    store_rows = (filled.where(F.coalesce(F.col("retailer") == F.col("brand"), F.lit(False)))
                  .join(stores, "retailer", "left_anti")
                  .withColumn("branch", F.lit("store")))
    brand_rows = (filled.where(~F.coalesce(F.col("retailer") == F.col("brand"), F.lit(False)))
                  .join(texts, "offer", "left_anti")
                  .withColumn("branch", F.lit("brand")))
    return store_rows.unionByName(brand_rows).select(
        "offer", "retailer", "brand", "seq", "branch")
