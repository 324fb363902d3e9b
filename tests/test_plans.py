"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

import re


from offerlens.plans import index, quality, search


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_jobs_stay_in_the_jvm(spark, sf001):
    from offerlens.operators import categorize as cat
    from offerlens.sources.tables import Tables
    t = Tables(spark, sf001)
    for df in (cat.categorize_offers(t.offers, t.brand_category),
               quality.validate_offers(spark, sf001), quality.brand_summary(spark, sf001)):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "FlatMapCoGroups",
                     "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    for df in (quality.popular_queries(spark, sf001), search.vector_topk(spark, sf001)):
        assert _plan(df).count("WindowGroupLimit") >= 2


def _formatted(df) -> str:
    return _plan(df) + "\n" + df._jdf.queryExecution().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    text = _formatted(quality.retailer_summary(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("seq" not in s for s in schemas)


def test_validity_filter_reaches_the_scan(spark, sf001):
    text = _formatted(search.vector_topk(spark, sf001))
    assert "PushedFilters: [IsNotNull(embedding)]" in text


def _filters(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Filter" in line]


def test_category_links_score_labels_once(spark, sf001):
    found = _filters(index.offer_category_links(spark, sf001))
    assert found and not any("array_intersect" in line for line in found)


def test_category_rollup_scores_labels_once(spark, sf001):
    found = _filters(quality.category_offer_rollup(spark, sf001))
    assert found and not any("array_intersect" in line for line in found)


def test_recommendations_do_not_search_again(spark, sf0001):
    assert "CartesianProduct" not in _plan(index.generate_recommendations(spark, sf0001))
