"""Search and inspection of the exported vector index.

Probes are logged request vectors; candidates are index rows.  Only valid
vectors take part (not null, exactly the index width, all values finite);
zero and non-unit vectors are searched as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import parse_category_set
from offerlens.operators.offers import keyed_offers, load_offer_table
from offerlens.operators.vector_search import (
    COSINE, DOT, L2, blocked_topk, similar_pairs, squared_norm, valid_vector)
from offerlens.session import checkpoint_root

INDEX_DIM = 384
DEFAULT_K = 10
# Index rows whose vectors are practically equal.
NEAR_DUPLICATE_COSINE = 0.999
# Vectors whose length differs from one by more than this are not unit.
UNIT_TOLERANCE = 0.01
# Categories searched by default when filtering.
DEFAULT_WANTED = ("Craft Beer", "Spiked Seltzer", "Whiskey")

# Taxonomy branch searched by default.
DEFAULT_BRANCH = "Snack Aisle"

PROMPT_HEAD = "Given these categories of items:"
PROMPT_TAIL = ("Recommend items to buy in each category and where to find them. "
               "For each category give a bulleted entry with its name, a "
               "recommendation and where to find it.")


def parse_categories(index: DataFrame) -> DataFrame:
    """``(offer_id, categories)`` with the set text read back into a list."""
    return index.select("offer_id", parse_category_set("categories").alias("categories"))


def valid_rows(df: DataFrame, dim: int = INDEX_DIM) -> DataFrame:
    return df.where(valid_vector("embedding", dim))


def validate_vectors(index: DataFrame, dim: int = INDEX_DIM) -> DataFrame:
    """Index rows whose vector cannot be searched reliably, first problem only."""
    e = F.col("embedding")
    non_finite = F.exists(e, lambda x: x.isNull() | F.isnan(x)
                          | (F.abs(x) == F.lit(float("inf"))))
    zero = F.forall(e, lambda x: x == 0)
    norm = F.sqrt(squared_norm("embedding"))
    problem = (F.when(e.isNull(), "null")
               .when(F.size(e) != dim, "wrong_width")
               .when(non_finite, "non_finite")
               .when(zero, "zero")
               .when(F.abs(norm - 1.0) > UNIT_TOLERANCE, "not_unit"))
    return (index.select("offer_id", problem.alias("problem"),
                         F.when(e.isNotNull(), F.size(e)).cast("int").alias("width"))
            .where(F.col("problem").isNotNull()))


def stale_index_ids(index: DataFrame, offers: DataFrame) -> DataFrame:
    """Index rows whose id belongs to no current offer (filled-retailer ids)."""
    ids = keyed_offers(offers).select("offer_id")
    return index.join(ids, "offer_id", "left_anti").select("offer_id", "upserted_at")


def offers_by_id(index: DataFrame, offers: DataFrame) -> DataFrame:
    """Stored offer rows whose id is held in the index (a semi-join)."""
    return (load_offer_table(offers).join(index.select("offer_id"), "offer_id", "left_semi")
            .select("offer_id", "offer", "retailer", "brand"))


def vector_topk(request_vectors: DataFrame, index: DataFrame, k: int = DEFAULT_K,
                metric: str | Sequence[str] = DOT, dim: int = INDEX_DIM) -> DataFrame:
    """Exact top-k index rows per valid request vector, under one metric or each of several."""
    return blocked_topk(valid_rows(request_vectors, dim).select("query_id", "embedding"),
                        valid_rows(index, dim).select("offer_id", "embedding"), k, metric)


def metric_topk(request_vectors: DataFrame, index: DataFrame, k: int = DEFAULT_K,
                metrics: Sequence[str] = (DOT, COSINE, L2), dim: int = INDEX_DIM) -> DataFrame:
    """Top-k under each metric: dot and cosine largest first, l2 smallest."""
    return vector_topk(request_vectors, index, k, metrics, dim)


def filtered_topk(request_vectors: DataFrame, index: DataFrame,
                  wanted: Sequence[str] = DEFAULT_WANTED, k: int = DEFAULT_K,
                  dim: int = INDEX_DIM) -> DataFrame:
    """Top-k among index rows in any wanted category; filtered before ranking."""
    wanted_arr = F.array(*[F.lit(w) for w in wanted])
    cands = (valid_rows(index, dim)
             .where(F.coalesce(F.arrays_overlap(parse_category_set("categories"), wanted_arr),
                               F.lit(False))))
    probes = valid_rows(request_vectors, dim)
    return blocked_topk(probes.select("query_id", "embedding"),
                        cands.select("offer_id", "embedding"), k, DOT)


def branch_topk(request_vectors: DataFrame, index: DataFrame, branch: DataFrame,
                k: int = DEFAULT_K, dim: int = INDEX_DIM) -> DataFrame:
    """Top-k among index rows with a category in ``branch`` (category), and which ones match."""
    matched = (parse_categories(index).select("offer_id", F.explode("categories").alias("category"))
               .join(branch, "category").groupBy("offer_id")
               .agg(F.array_sort(F.collect_set("category")).alias("matched")))
    cands = valid_rows(index, dim).join(matched, "offer_id", "left_semi")
    hits = blocked_topk(valid_rows(request_vectors, dim).select("query_id", "embedding"),
                        cands.select("offer_id", "embedding"), k, DOT)
    return hits.join(matched, "offer_id").select("query_id", "rank", "offer_id", "score", "matched")


def vector_neighbors(index: DataFrame, k: int = DEFAULT_K, dim: int = INDEX_DIM) -> DataFrame:
    """Each valid vector's k most similar other vectors (dot product)."""
    v = valid_rows(index, dim).select("offer_id", "embedding")
    probes = v.select(F.col("offer_id").alias("probe_id"), "embedding")
    hits = blocked_topk(probes, v, k, DOT, probe_id="probe_id", exclude_self=True)
    return hits.select(F.col("probe_id").alias("offer_id"), "rank",
                       F.col("offer_id").alias("neighbor_id"), "score")


def near_duplicate_vectors(index: DataFrame, min_cosine: float = NEAR_DUPLICATE_COSINE,
                           dim: int = INDEX_DIM) -> DataFrame:
    """Pairs of valid, non-zero vectors with cosine similarity >= bound."""
    v = valid_rows(index, dim).where(squared_norm("embedding") > 0)
    return similar_pairs(v.select("offer_id", "embedding"), min_cosine)


def enrich_hits(hits: DataFrame, offers: DataFrame) -> DataFrame:
    """Hits with offer text, retailer and brand; stale ids are dropped.

    Ranks are kept, so a dropped hit leaves a gap.
    """
    table = load_offer_table(offers).select("offer_id", "offer", "retailer", "brand")
    return hits.join(table, "offer_id", "inner").select(
        "query_id", "rank", "offer_id", "offer", "retailer", "brand", "score")


def request_categories(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Per probe, the sorted distinct union of its hits' categories."""
    cats = parse_categories(index)
    joined = hits.join(cats, "offer_id", "left")
    return joined.groupBy("query_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(
            F.coalesce(F.col("categories"), F.array().cast("array<string>"))))))
        .alias("categories"))


def render_prompts(request_cats: DataFrame) -> DataFrame:
    """The recommendation prompt of every request with categories.

    Only the categories enter the prompt, not the request or the offers.
    """
    prompt = F.concat(F.lit(PROMPT_HEAD + "\n\n"), F.array_join("categories", ", "),
                      F.lit("\n\n" + PROMPT_TAIL))
    return (request_cats.where(F.size("categories") > 0)
            .select("query_id", prompt.alias("prompt")))


def _reached(request_cats: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` and category: the ``requests`` that reach it and their share of all with these keys.

    All requests are counted in the same pass, under a mark of their own, so ``request_cats`` is
    worked out once; only the counts are stored and read again.
    """
    checkpoint_root(request_cats.sparkSession)
    every = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(True).alias("every")))
    reached = F.transform("categories", lambda c: F.struct(c.alias("category"), F.lit(False).alias("every")))
    counts = (request_cats.select(*keys, F.inline(F.concat(reached, every)))
              .groupBy(*keys, "category", "every").agg(F.count(F.lit(1)).alias("requests")).checkpoint())
    totals = counts.where("every").select(*keys, F.col("requests").alias("total"))
    found = counts.where("not every")
    return (found.join(totals, list(keys)) if keys else found.crossJoin(totals)).select(
        *keys, "category", "requests", (F.col("requests") / F.col("total")).alias("share"))


def category_demand(request_cats: DataFrame) -> DataFrame:
    """For each category, how many requests reach it and their share."""
    return _reached(request_cats)


def flatten_matches(responses: DataFrame, matches: str = "matches") -> DataFrame:
    """Unnest search responses into one row per match, best first.

    ``responses`` holds ``query_id`` and an array of ``(id, score, metadata)``
    structs as a vector service returns them; the result is ``(query_id,
    rank, offer_id, score, categories)`` with the metadata's category text
    parsed into a list.  Ranks follow the array order, from 1.
    """
    m = F.posexplode(matches).alias("pos", "m")
    return responses.select("query_id", m).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("m.id").alias("offer_id"), F.col("m.score").alias("score"),
        parse_category_set(F.col("m.metadata").getItem("Categories")).alias("categories"))


def category_demand_daily(request_cats: DataFrame, requests: DataFrame) -> DataFrame:
    """Per UTC day of asking and category: requests reaching it, and their share.

    ``share`` divides by that day's requests that have a hit list.
    """
    from offerlens.operators.requests import dedupe_requests, utc_day
    asked = dedupe_requests(requests).select("query_id", utc_day("asked_at").alias("day"))
    return _reached(request_cats.join(asked, "query_id", "inner"), "day")
