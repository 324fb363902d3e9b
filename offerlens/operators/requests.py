"""Request log cleaning, text normalisation and request profiles."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.text import is_blank_or_null

DEFAULT_RESULTS = 5
MAX_RESULTS = 10
TOP_TEXTS_PER_DAY = 10


def request_text() -> Column:
    """The typed request when neither null nor empty, else the preset."""
    return F.when(is_blank_or_null("query"), F.col("preset")).otherwise(F.col("query"))


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``query_id``; rows logged twice are identical copies."""
    return requests.dropDuplicates(["query_id"])


def _with_k(requests: DataFrame) -> DataFrame:
    return (dedupe_requests(requests)
            .select("query_id", "asked_at", request_text().alias("text"),
                    F.coalesce(F.col("k"), F.lit(DEFAULT_RESULTS)).cast("int").alias("k")))


def _k_valid() -> Column:
    return (F.col("k") >= 1) & (F.col("k") <= MAX_RESULTS)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """One answerable request per id: ``(query_id, asked_at, text, k)``.

    The text is the typed request, else the preset; nothing is trimmed or
    re-cased.  A missing k means 5; requests with k outside 1..10 are not
    returned (see ``rejected_requests``).
    """
    return _with_k(requests).where(_k_valid())


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests set aside because their k is outside 1..10."""
    return (_with_k(requests).where(~_k_valid())
            .withColumn("reason", F.lit("k_out_of_range")))


@F.pandas_udf(T.StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation (Spark SQL has no built-in for it)."""
    return texts.str.normalize("NFKC")


def normalised_text(text) -> Column:
    """NFKC, lower-cased, trimmed, inner white space runs made one space."""
    t = F.lower(nfkc(F.col(text) if isinstance(text, str) else text))
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.regexp_replace(t, r"^ | $", "")


def normalised_requests(requests: DataFrame) -> DataFrame:
    """Deduplicated requests with their normalised text; empty texts dropped.

    ``k`` is ignored here, so requests with an invalid k still count.
    """
    return (dedupe_requests(requests)
            .select("query_id", "session_id", "asked_at",
                    normalised_text(request_text()).alias("text"))
            .where(F.col("text") != ""))


def utc_day(ts: str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))
                                 .cast("int"))


def popular_queries(requests: DataFrame, top: int = TOP_TEXTS_PER_DAY) -> DataFrame:
    """The most asked normalised texts per UTC day, ranked 1..top.

    Counts are combined map-side per (day, text) before the shuffle, and
    the ranking window only sees one row per (day, text).
    """
    counts = (normalised_requests(requests)
              .groupBy(utc_day("asked_at").alias("day"), "text")
              .agg(F.countDistinct("query_id").alias("requests")))
    w = Window.partitionBy("day").orderBy(F.desc("requests"), F.asc("text"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("day", "rank", "text", "requests"))


def approx_distinct_queries(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised texts per UTC day (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimator; the sketch
    is merged across partitions, so memory stays fixed however many
    requests a day holds.
    """
    return (normalised_requests(requests)
            .groupBy(utc_day("asked_at").alias("day"))
            .agg(F.approx_count_distinct("text", rsd).alias("distinct_texts")))


def approx_top_queries(requests: DataFrame, top: int = 20,
                       max_items_tracked: int = 10000) -> DataFrame:
    """Most frequent normalised texts in one pass with a frequent-items sketch.

    The sketch keeps at most ``max_items_tracked`` counters per partition,
    so a count is off by at most about 3.5 N / max_items_tracked.
    """
    sketch = normalised_requests(requests).agg(
        F.expr(f"approx_top_k(text, {int(top)}, {int(max_items_tracked)})").alias("items"))
    items = sketch.select(F.posexplode("items").alias("pos", "item"))
    # at most ``top`` rows reach this window
    w = Window.orderBy(F.desc("requests"), F.asc("text"))
    return (items.select(F.col("item.item").alias("text"),
                         F.col("item.count").cast("long").alias("requests"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "text", "requests"))


def session_summary(requests: DataFrame) -> DataFrame:
    """Requests, time span and distinct normalised texts per session."""
    base = (dedupe_requests(requests).where(F.col("session_id").isNotNull())
            .select("query_id", "session_id", "asked_at",
                    normalised_text(request_text()).alias("text")))
    return base.groupBy("session_id").agg(
        F.countDistinct("query_id").alias("requests"),
        F.min("asked_at").alias("first_at"),
        F.max("asked_at").alias("last_at"),
        F.countDistinct(F.when(F.col("text") != "", F.col("text"))).alias("distinct_texts"))
