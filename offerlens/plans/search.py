"""Jobs over the exported vector index and the logged request vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import clicks, demand
from offerlens.operators import search as srch
from offerlens.operators.offers import load_offer_table
from offerlens.operators.taxonomy import category_branch
from offerlens.session import work_path
from offerlens.sources.tables import Tables


def parse_category_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index metadata set text read back into sorted category lists."""
    return srch.parse_categories(Tables(spark, tables_dir).index_snapshot)


def validate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index rows whose vectors cannot be searched reliably."""
    return srch.validate_vectors(Tables(spark, tables_dir).index_snapshot)


def stale_index_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index ids that belong to no current offer."""
    t = Tables(spark, tables_dir)
    return srch.stale_index_ids(t.index_snapshot, t.offers)


def offers_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offer rows for the ids held in the index."""
    t = Tables(spark, tables_dir)
    return srch.offers_by_id(t.index_snapshot, t.offers)


def vector_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-10 index rows per logged request vector."""
    t = Tables(spark, tables_dir)
    return srch.vector_topk(t.request_vectors, t.index_snapshot)


def metric_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 under dot product, cosine and Euclidean distance."""
    t = Tables(spark, tables_dir)
    return srch.metric_topk(t.request_vectors, t.index_snapshot)


def filtered_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 among index rows in the wanted categories."""
    t = Tables(spark, tables_dir)
    return srch.filtered_topk(t.request_vectors, t.index_snapshot)


def vector_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every index vector."""
    return srch.vector_neighbors(Tables(spark, tables_dir).index_snapshot)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of index vectors that are practically the same."""
    return srch.near_duplicate_vectors(Tables(spark, tables_dir).index_snapshot)


def enrich_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hits with offer text, retailer and brand."""
    t = Tables(spark, tables_dir)
    return srch.enrich_hits(srch.vector_topk(t.request_vectors, t.index_snapshot), t.offers)


def request_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct categories of each request's top hits."""
    t = Tables(spark, tables_dir)
    hits = srch.vector_topk(t.request_vectors, t.index_snapshot)
    return srch.request_categories(hits, t.index_snapshot)


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendation prompt of each request."""
    return srch.render_prompts(request_categories(spark, tables_dir))


def category_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests reach each category among their top hits."""
    return srch.category_demand(request_categories(spark, tables_dir))


def vector_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid index vectors partitioned into at most 64 cells."""
    from offerlens.operators import cells
    t = Tables(spark, tables_dir)
    assigned, _, _ = cells.assign_cells(srch.valid_rows(t.index_snapshot).select(
        "offer_id", "embedding"), settled=True)
    return assigned.select("offer_id", "cell")


def approx_topk(spark: SparkSession, tables_dir: str, index_root: str | None = None) -> DataFrame:
    """Top-10 per request vector from the nearest cells of a stored index.

    The index is built at ``index_root`` unless one lies there already, so later
    runs only search.  How many cells to look into is measured for the probes.
    """
    from offerlens.operators.cell_index import open_or_build
    t = Tables(spark, tables_dir)
    index = open_or_build(srch.valid_rows(t.index_snapshot), index_root or work_path(spark, "cells"))
    probes = srch.valid_rows(t.request_vectors).select("query_id", "embedding")
    return index.approx_topk(probes, srch.DEFAULT_K, index.calibrate(probes, srch.DEFAULT_K))


def category_demand_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and category, how many requests reach it among their top hits."""
    t = Tables(spark, tables_dir)
    hits = srch.vector_topk(t.request_vectors, t.index_snapshot)
    return srch.category_demand_daily(srch.request_categories(hits, t.index_snapshot),
                                      t.requests)


def offer_category_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 index rows per request vector within one branch of the taxonomy."""
    t = Tables(spark, tables_dir)
    branch = category_branch(spark, t.categories, srch.DEFAULT_BRANCH)
    return srch.branch_topk(t.request_vectors, t.index_snapshot, branch)


def search_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and NDCG per day of searched and of reranked offers, judged by clicks."""
    t = Tables(spark, tables_dir)
    return clicks.search_quality_daily(t.requests, load_offer_table(t.offers), t.opened_offers)


def related_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each offer, the ten offers opened in most of the same sessions."""
    t = Tables(spark, tables_dir)
    return clicks.related_offers(t.opened_offers, t.requests, load_offer_table(t.offers))


def unmet_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What users ask for, how often that leads to an opened offer, and how well offers match."""
    t = Tables(spark, tables_dir)
    return demand.unmet_demand(t.requests, load_offer_table(t.offers), t.opened_offers)


def partner_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly count of shown and opened offers per store and per brand."""
    t = Tables(spark, tables_dir)
    return demand.partner_report(t.requests, load_offer_table(t.offers), t.opened_offers)


def request_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelled requests with the far more frequent text that each one means."""
    return demand.request_corrections(Tables(spark, tables_dir).requests)
