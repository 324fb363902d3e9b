"""A hot key (one brand on a third of the offers) is split, not gathered.

The skewed rows are made up for the test.  With broadcasts off and low skew
thresholds, adaptive execution splits the hot brand's partition of the
brand join; the categorised result must not change.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from offerlens.operators import categorize as cat
from offerlens.sources.tables import Tables


# no broadcasts, and partitions of a few kilobytes already count as skewed
SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
}


@contextlib.contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_brand_is_split_and_results_hold(spark, sf001):
    t = Tables(spark, sf001)
    offers = t.offers
    n = offers.count()
    hot = (offers.limit(n // 2)
           .select(F.concat(F.lit("hot deal "), F.col("seq").cast("string")).alias("offer"),
                   F.lit("SOMESHOP").alias("retailer"), F.lit("HOTBRAND").alias("brand"),
                   (F.col("seq") + F.lit(10_000_000)).alias("seq")))
    skewed = offers.unionByName(hot)
    links = t.brand_category.unionByName(
        t.brand_category.sparkSession.createDataFrame(
            [("HOTBRAND", "Water", 10_000_001), ("HOTBRAND", "Dairy", 10_000_002)],
            t.brand_category.schema))
    expected = sorted((tuple(r) for r in cat.specific_brand_join(skewed, links).collect()), key=repr)
    with settings(spark, SPLIT_EARLY):
        joined = cat.specific_brand_join(skewed, links)
        got = sorted((tuple(r) for r in joined.collect()), key=repr)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert got == expected
    assert "isSkewJoin=true" in plan or "skew=true" in plan


def test_hot_store_is_split_and_results_hold(spark, sf0001):
    t = Tables(spark, sf0001)
    hot = t.offers.select(F.concat(F.lit("hot store deal "), "seq").alias("offer"), F.lit("HOTSTORE").alias("retailer"),
                          F.lit("HOTSTORE").alias("brand"), (F.col("seq") + 10_000_000).alias("seq"))
    # a split takes whole map outputs, so the hot rows have to come from several tasks
    offers = t.offers.unionByName(hot.repartition(8))
    links = t.brand_category.unionByName(
        spark.createDataFrame([("HOTSTORE", "Water", 10_000_001)], t.brand_category.schema))
    expected = sorted(map(repr, cat.label_generic_offers(offers, links).collect()))
    with settings(spark, SPLIT_EARLY):
        labelled = cat.label_generic_offers(offers, links)
        assert sorted(map(repr, labelled.collect())) == expected
        plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "isSkewJoin=true" in plan or "skew=true" in plan


def _most_joined_rows(df) -> int:
    """Rows that the largest join of ``df`` puts out."""
    df.collect()
    nodes, most = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            if "Join" in node.nodeName():
                most = max(most, node.metrics().apply("numOutputRows").value())
            nodes += [node.children().apply(k) for k in range(node.children().size())]
    return most


def test_repeated_links_do_not_multiply_offers(spark):
    offers = spark.createDataFrame([(f"deal {k}", "shop", None, k) for k in range(200)],
                                   "offer string, retailer string, brand string, seq long")
    links = spark.createDataFrame([(None, "Gum" if k % 2 else "Candy", k) for k in range(100)],
                                  "brand string, brand_category string, seq long")
    found = cat.candidate_labels(offers, links)
    assert {(tuple(r["candidates"]), r["first_seq"]) for r in found.collect()} == {
        (("Candy", "Gum"), k) for k in range(200)}
    assert _most_joined_rows(found) == 200
