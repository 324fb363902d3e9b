"""Documents to training shards: judge, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, tables_dir) and returns documents; its result is
written as Parquet and read again as the next stage's input, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import decontaminate, mixing, quality, sharding, simhash
from offerlens.llm.jobs import SHARDS
from offerlens.llm.tables import stored
from offerlens.session import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the fixed checks or the learned rules reject."""
    rules = quality.learn_rules(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return quality.judge(docs, rules).where("judged.kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate.drop_contaminated(
        docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in training order."""
    return mixing.mix(docs, mixing.alternating_schedule(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.assign_shards(docs, sharding.even_tree(SHARDS))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
