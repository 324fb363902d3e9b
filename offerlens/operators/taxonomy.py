"""Walk the category taxonomy and roll offer counts up it.

Parents are referenced by *name*, several rows can share a name, some rows
are their own parent and chains can cycle.  So the walk goes up
a level at a time and follows only ancestors that a row has not met yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.text import tokens
from offerlens.session import checkpoint_root

def category_ancestors(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """Every (category_id, ancestor) reachable by parent names, fewest steps.

    Self-parent edges and null parents are ignored; a parent name without
    a row ends its path but is listed; ``is_root`` is true when the
    ancestor has no onward edge.
    """
    checkpoint_root(spark)
    rows = categories.select("category_id", F.col("product_category").alias("name"),
                             F.col("is_child_category_to").alias("ancestor")).where("ancestor <> name")
    onward = rows.select(F.col("name").alias("ancestor"), F.col("ancestor").alias("parent")).distinct().checkpoint()
    newest = rows.distinct().withColumn("depth", F.lit(1)).checkpoint()
    reached = newest
    while not newest.isEmpty():
        newest = newest.join(onward, "ancestor").where("parent <> name").select(
            "category_id", "name", F.col("parent").alias("ancestor"), (F.col("depth") + 1).alias("depth")) \
            .distinct().join(reached, ["category_id", "ancestor"], "left_anti").select(*newest.columns).checkpoint()
        reached = reached.unionByName(newest)
    further = onward.select("ancestor").distinct().withColumn("_further", F.lit(True))
    return (reached.groupBy("category_id", "ancestor").agg(F.min("depth").alias("depth"))
            .join(further, "ancestor", "left")
            .select("category_id", "ancestor", "depth", F.col("_further").isNull().alias("is_root")))


def category_branch(spark: SparkSession, categories: DataFrame, root: str) -> DataFrame:
    """``(category)``: the root's name and the names of all rows below it."""
    below = category_ancestors(spark, categories).where(F.col("ancestor") == root)
    return (categories.join(below, "category_id", "left_semi")
            .select(F.col("product_category").alias("category"))
            .unionByName(spark.range(1).select(F.lit(root).alias("category"))).distinct())


def name_trigrams(name: str) -> Column:
    """Distinct trigrams of a name's tokens, each with two blanks before and one after it."""
    def runs(token: Column) -> Column:
        padded = F.concat(F.lit("  "), token, F.lit(" "))
        return F.transform(F.sequence(F.lit(1), F.length(token) + 1),
                           lambda at: F.substring(padded, at, F.lit(3)))
    return F.array_distinct(F.flatten(F.transform(tokens(name), runs)))


def category_name_suggestions(brand_category: DataFrame, categories: DataFrame) -> DataFrame:
    """The most similar taxonomy name for each brand link whose category is unknown.

    Each distinct name is compared once, and only with names that share a
    trigram; similarity is the Jaccard overlap of the two trigram sets.
    """
    known = categories.where("product_category is not null").groupBy(
        F.col("product_category").alias("suggestion")).agg(F.max_by("category_id", "seq").alias("category_id"))
    links = brand_category.where("brand_category is not null").join(
        known, F.col("brand_category") == F.col("suggestion"), "left_anti")

    def by_trigram(names: DataFrame, name: str, size: str) -> DataFrame:
        grams = names.select(name, name_trigrams(name).alias("grams"))
        return grams.select(name, F.size("grams").alias(size), F.explode("grams").alias("gram"))

    shared = (by_trigram(links.select("brand_category").distinct(), "brand_category", "own")
              .join(by_trigram(known, "suggestion", "other"), "gram")
              .groupBy("brand_category", "suggestion", "own", "other").agg(F.count("*").alias("both")))
    similarity = F.col("both") / (F.col("own") + F.col("other") - F.col("both"))
    best = shared.groupBy("brand_category").agg(F.min(F.struct(
        (-similarity).alias("less"), "suggestion")).alias("best")).select(
        "brand_category", "best.suggestion", (-F.col("best.less")).alias("similarity"))
    return (links.join(best, "brand_category", "left").join(known, "suggestion", "left")
            .select("seq", "brand", "brand_category", "suggestion", "category_id",
                    F.coalesce("similarity", F.lit(0.0)).alias("similarity")))


def category_offer_rollup(spark: SparkSession, processed: DataFrame,
                          categories: DataFrame) -> DataFrame:
    """Distinct offers per category name, counting descendants' offers.

    An offer counts for each name in its list and for every ancestor of a
    taxonomy row with one of those names.  Offer-category pairs are made
    distinct before the expansion, and the ancestor table is bounded by the
    taxonomy, so the join multiplies each pair by its ancestor count only.
    """
    # never empty; a plain explode would test that first and choose the labels again to do so
    pairs = (processed.select("offer_id", F.explode_outer("categories").alias("category"))
             .where("category is not null").distinct())
    anc = category_ancestors(spark, categories)
    up = (categories.select("category_id", F.col("product_category").alias("category"))
          .join(anc, "category_id", "inner")
          .select("category", "ancestor").distinct())
    lifted = pairs.join(up, "category", "inner").select(
        "offer_id", F.col("ancestor").alias("category"))
    return (pairs.unionByName(lifted).groupBy("category")
            .agg(F.countDistinct("offer_id").alias("offers")))
