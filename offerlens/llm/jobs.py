"""One job per operator over the tables in a folder: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import (decontaminate, language_model, mixing, quality, secret_scan, sharding,
                           simhash, substring_dedup, token_alignment, token_files, warc)
from offerlens.llm.tables import running_total, stored, word_count
from offerlens.session import table_path, work_path

SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents with weights 1, 2, 3 in turn and tell what training reads of each, and when first.

    ``taken`` and ``read_order``, the number of documents that come before it, are read
    from the mixed documents; a document that the mix leaves out has 0 and null.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    plan = stored(mixing.plan_mix(docs, mixing.alternating_schedule(docs)), "mix-plan")
    mixed = stored(mixing.follow_plan(docs, plan).select(
        F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), F.xxhash64("text").alias("_text_hash"),
        word_count(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("at")), "mixed-documents")
    read = mixed.groupBy("_doc_id", "_source", "_text_hash").agg(
        F.sum("words").alias("words"), F.min("at").alias("at"), F.lit(1).alias("one"))
    read = running_total(read, ["at"], "one", "read_order", name="mixed-order")
    same = F.col("text_hash") == F.col("_text_hash")
    for c in ("doc_id", "source"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return plan.join(read, same, "left").select(
        F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))).alias("_n"), "*").select(
        "doc_id", "size", "source_size", "target", F.expr("coalesce(words div n_rows, 0)").alias("taken"),
        F.get("moments", F.lit(0)).alias("first_read"), "read_order")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    rules = quality.learn_rules(docs, _table(spark, tables_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.judge(docs, rules).select(
        "doc_id", *(f"judged.counts.{c}" for c in counts), "judged.base_failed", "judged.kept",
        "judged.rejected_by")


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each one as read back."""
    folder = work_path(spark, "tokens")
    index = token_files.write_token_files(
        _table(spark, tables_dir, "documents"), folder,
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    read = token_files.read_token_files(index, folder).select(
        "part", "offset", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return running_total(read, ["part", "offset"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and describe each one as read back."""
    folder = work_path(spark, "archives")
    files = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(files, folder, payloads=False).where("error is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the share of each passage covered."""
    return decontaminate.find_passages(_table(spark, tables_dir, "documents"),
                                       _table(spark, tables_dir, "benchmark"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    tree = sharding.even_tree(SHARDS)
    placed = sharding.assign_shards(sharding.assign_shards(docs, tree),
                                    sharding.with_new_region(tree, SHARDS), "grown_shard")
    return sharding.number_slots(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, from a model that one fold has not trained."""
    return language_model.score_held_out(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place the secrets in every document, by a new ledger."""
    docs = _table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secret_scan.SecretLedger(spark, work_path(spark, "secret-ledger")).scan(docs)
    spans = lambda findings: F.array_join(F.transform(findings, lambda x: F.concat_ws(
        ":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select(
        F.col("path").alias("doc_id"), count("assign").alias("n_assign"),
        count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    kept = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer in every document."""
    a_file, b_file = (os.path.join(os.environ["TOKENIZER_DIR"], name)
                      for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = token_alignment.align(_table(spark, tables_dir, "documents"), a_file, b_file)
    return token_alignment.count_links(
        stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"), 32_000).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
