"""Jobs that build, maintain, export and search the offer vector index.

Jobs that write tables do so under a fresh folder in the shared work area
(``spark.checkpoint.dir``) unless an output folder is given, and return the
written table read back, so later actions never recompute the pipeline or
call a model again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.embed import DEFAULT_EMBEDDER, Embedder
from offerlens.functions.text import format_category_set, parse_category_set
from offerlens.operators import categorize as cat
from offerlens.operators import click_model
from offerlens.operators import index as idx
from offerlens.operators import recommend as rec
from offerlens.operators import requests as req
from offerlens.operators import search as srch
from offerlens.operators.offers import load_offer_table as stored_offers
from offerlens.session import checkpoint_root, work_path
from offerlens.sources.csv_files import positions_within, read_csv, write_csv
from offerlens.sources.tables import Tables
from offerlens.sources.vector_table import VectorTable

EXPORT_BATCH_ROWS = 1000


def _processed(t: Tables) -> DataFrame:
    return cat.categorize_offers(t.offers, t.brand_category)


def _open_vector_table(spark: SparkSession, root: str, embedder: Embedder) -> VectorTable:
    table = VectorTable(spark, root)
    table.create_if_absent(embedder.dim, "dotproduct", embedder.name)
    return table


def build_index(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                embedder: Embedder = DEFAULT_EMBEDDER) -> DataFrame:
    """Categorise offers, embed each offer id's text and upsert the vectors.

    Creates the vector table when absent (width, dot-product metric and
    embedder recorded), rejects vectors of another width, and upserts by
    ``offer_id``; running it twice leaves the same table.
    """
    t = Tables(spark, tables_dir)
    table = _open_vector_table(spark, table_root or work_path(spark, "vectors"), embedder)
    table.upsert(idx.build_vectors(_processed(t), embedder), note="build_index")
    return table.read()


def upsert_vectors(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                   embedder: Embedder = DEFAULT_EMBEDDER) -> DataFrame:
    """Merge freshly built vectors into the exported index.

    The export is loaded as version one of a vector table, the merge is
    written as a new version, and the previous version stays readable until
    the new one is committed.  ``from_batch`` marks rows from the new batch.
    """
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    table = _open_vector_table(spark, table_root or work_path(spark, "vectors"), embedder)
    batch = idx.build_vectors(_processed(t), embedder).checkpoint()
    if table.version() == 0:
        table.load(srch.parse_categories(t.index_snapshot).join(
            t.index_snapshot.select("offer_id", "embedding"), "offer_id"), note="export")
    table.upsert(batch, note="upsert_vectors")
    flags = batch.select("offer_id", F.lit(True).alias("from_batch"))
    return (table.read().join(flags, "offer_id", "left")
            .select("offer_id", "embedding", "categories",
                    F.coalesce("from_batch", F.lit(False)).alias("from_batch")))


def vector_table_history(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                         embedder: Embedder = DEFAULT_EMBEDDER) -> DataFrame:
    """Which ids each refresh of a new vector table inserted, updated or retired.

    The table takes the exported index, then the vectors of current offers, then
    drops the ids no offer uses any more.  ``VectorTable.history`` reports the
    same for any vector table.
    """
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    table = _open_vector_table(spark, table_root or work_path(spark, "vectors"), embedder)
    batch = idx.build_vectors(_processed(t), embedder).checkpoint()
    table.load(t.index_snapshot.withColumn("categories", parse_category_set("categories")), "export")
    table.upsert(batch, "refresh")
    changes = idx.index_changes(t.index_snapshot, batch)
    table.remove(changes.where("action = 'retire'"), "retire")
    return table.history()


def index_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids a refresh would insert, update or retire."""
    t = Tables(spark, tables_dir)
    processed = _processed(t)
    batch = idx.index_rows(processed).select("offer_id", "categories")
    return idx.index_changes(t.index_snapshot, batch)


def export_vector_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          batch_rows: int = EXPORT_BATCH_ROWS,
                          embedder: Embedder = DEFAULT_EMBEDDER) -> DataFrame:
    """Write vector-store records in bounded batches and return them.

    Every record must have the table width; the export fails otherwise.
    Records are written as JSON lines, at most ``batch_rows`` per file, so a
    loader can send each file as one bounded request.
    """
    t = Tables(spark, tables_dir)
    records = idx.vector_records(idx.build_vectors(_processed(t), embedder))
    # checked while the records are written, so offers are categorised and embedded once
    fits = F.coalesce(F.size("values") == embedder.dim, F.lit(False))
    records = records.withColumn("values", F.when(fits, F.col("values")).otherwise(
        F.raise_error(F.lit(f"records must have {embedder.dim} values"))))
    path = out_dir or work_path(spark, "vector-records")
    records.write.mode("errorifexists").option("maxRecordsPerFile", batch_rows).json(path)
    return spark.read.schema(records.schema).json(path)


PROCESSED_CSV_SCHEMA = T.StructType([
    T.StructField("index", T.LongType()), T.StructField("offer", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("offer_id", T.StringType())])


def export_processed_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            slices: int | None = None) -> DataFrame:
    """Write processed offers as one CSV, read it back and check it.

    Columns: position within branch, offer, category set text, offer id;
    brand-specific rows first.  The file goes to a new folder, so no input
    is overwritten, and the read-back must equal the written rows.
    """
    t = Tables(spark, tables_dir)
    processed = _processed(t)
    parts = slices or max(1, spark.sparkContext.defaultParallelism)
    rows = (positions_within(processed, "branch", "seq", parts)
            .select("index", "offer", format_category_set("categories").alias("category"),
                    "offer_id", "branch", "seq"))
    path = out_dir or work_path(spark, "processed-offers-csv")
    write_csv(rows.orderBy("branch", "seq").drop("branch", "seq"), path)
    back = read_csv(spark, path, PROCESSED_CSV_SCHEMA)
    written = rows.drop("branch", "seq")
    if back.exceptAll(written).limit(1).count() or written.exceptAll(back).limit(1).count():
        raise RuntimeError(f"CSV read back from {path} differs from the rows written")
    return back


def offer_category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed offers exploded to (offer_id, category, category_id)."""
    t = Tables(spark, tables_dir)
    return idx.offer_category_links(_processed(t), t.categories)


def embed_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector per distinct offer text."""
    return rec.embed_offers(Tables(spark, tables_dir).offers)


def resolve_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answerable requests; those with k outside 1..10 are quarantined."""
    t = Tables(spark, tables_dir)
    path = out_dir or work_path(spark, "requests")
    req.rejected_requests(t.requests).write.mode("errorifexists").parquet(f"{path}/quarantine")
    return req.resolve_requests(t.requests)


def embed_requests(spark: SparkSession, tables_dir: str, embedder: Embedder = DEFAULT_EMBEDDER) -> DataFrame:
    """One vector per resolved request, as wide as those of the exported index.

    The export does not name its embedder, so only the width of most of its
    vectors is compared; another width is an error.
    """
    t = Tables(spark, tables_dir)
    width = t.index_snapshot.where("embedding is not null").agg(F.mode(F.size("embedding"))).first()[0]
    return rec.embed_requests(req.resolve_requests(t.requests), embedder, {"dimension": width})


def search_offers(spark: SparkSession, tables_dir: str, embedder: Embedder = DEFAULT_EMBEDDER) -> DataFrame:
    """Each logged request's best offers over the whole stored offer table."""
    t = Tables(spark, tables_dir)
    return rec.search_offers(req.resolve_requests(t.requests), stored_offers(t.offers), embedder)


def rerank_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-20 search hits rescored as text pairs; each request keeps its k."""
    t = Tables(spark, tables_dir)
    resolved = req.resolve_requests(t.requests)
    deep = rec.search_offers(resolved, stored_offers(t.offers), depth=rec.RERANK_DEPTH)
    return rec.rerank_hits(resolved, deep)


def learn_rerank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Later requests' hits in the order learned from earlier clicks."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    return click_model.learn_rerank(t.requests, stored_offers(t.offers), t.opened_offers,
                                    out_dir or work_path(spark, "learn-rerank"))


def recommend(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
              embedder: Embedder = DEFAULT_EMBEDDER, generator=None) -> DataFrame:
    """Raw tables to ranked offers and one recommendation per request.

    Categorises offers, builds the vector table, searches it for every
    resolved request, and writes ``results`` (ranked offers) and
    ``recommendations`` (categories, prompt, generated text or error; none
    for a request without hits).  The model runs once per distinct prompt
    and its output is stored before it is joined back.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or work_path(spark, "recommend")
    checkpoint_root(spark)
    processed = _processed(t).checkpoint()
    table = _open_vector_table(spark, f"{root}/vectors", embedder)
    table.upsert(idx.build_vectors(processed, embedder), note="recommend")
    vectors = table.read()
    resolved = req.resolve_requests(t.requests)
    results = rec.ranked_results(resolved, vectors, processed, stored_offers(t.offers),
                                 embedder)
    results.write.mode("errorifexists").parquet(f"{root}/results")
    results = spark.read.parquet(f"{root}/results")
    prompts = rec.prompts_for(rec.result_categories(results, vectors))
    rec.generate_recommendations(prompts, generator).write.mode("errorifexists").parquet(
        f"{root}/generated")
    generated = spark.read.parquet(f"{root}/generated")
    (prompts.join(generated, "prompt", "left")
     .select("query_id", "categories", "prompt", "text", "error")
     .write.mode("errorifexists").parquet(f"{root}/recommendations"))
    return results.select("query_id", "rank", "offer", "retailer", "brand", "score")


def generate_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             generator=None) -> DataFrame:
    """Generated recommendation text for each request's prompt.

    Prompts come from the categories of each logged request vector's top
    hits in the exported index; the model is called once per distinct prompt
    and its output is stored before being attached to requests.
    """
    t = Tables(spark, tables_dir)
    hits = srch.vector_topk(t.request_vectors, t.index_snapshot)
    # stored, since both the model and the result need the prompts
    found = work_path(spark, "request-categories")
    srch.request_categories(hits, t.index_snapshot).write.parquet(found)
    prompts = rec.prompts_for(spark.read.parquet(found))
    path = out_dir or work_path(spark, "generated")
    rec.generate_recommendations(prompts, generator).write.mode("errorifexists").parquet(path)
    generated = spark.read.parquet(path)
    return prompts.join(generated, "prompt", "left").select("query_id", "prompt", "text", "error")
