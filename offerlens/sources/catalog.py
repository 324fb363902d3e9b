"""Catalog tables for the cleaned taxonomy, brand links and offers.

A rebuild validates before it writes: rows with a value over 1,000 code
points and rows repeating a key (all but the last by ``seq``) are written to
a quarantine table with their reason instead of failing half-way.

Every rebuild writes its rows as a load of its own, a partition of each stored
table.  The tables that users read are views of the last load that ``published``
names.  One row is added there when all tables are complete, so readers see the
old set or the new one, wherever a rebuild stops.  Columns bind by name and nulls
stay nulls.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.text import MAX_VALUE_CHARS, filled_retailer, offer_id, too_long
from offerlens.operators.offers import attach_category_ids

DEFAULT_SCHEMA = "offer_catalog"

# Stored columns of each catalog table, all VARCHAR(1000).
TABLE_COLUMNS = {
    "categories": ["category_id", "product_category", "is_child_category_to"],
    "brand": ["brand", "brand_category", "category_id"],
    "offer": ["offer_id", "offer", "retailer", "brand"],
}
TABLE_KEYS = {"categories": "category_id", "brand": None, "offer": "offer_id"}


def catalog_inputs(categories: DataFrame, brand_category: DataFrame,
                   offers: DataFrame) -> dict[str, DataFrame]:
    """The rows each catalog table is loaded from, with their ``seq``."""
    keyed_offers = offers.select(
        offer_id("offer", filled_retailer("retailer")).alias("offer_id"), "offer",
        filled_retailer("retailer").alias("retailer"), "brand", "seq")
    return {
        "categories": categories,
        "brand": attach_category_ids(brand_category, categories),
        "offer": keyed_offers,
    }


def split_rows(rows: DataFrame, columns: list[str], key: str | None) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: too-long values first, then repeated keys.

    Of the rows sharing a key the one with the largest ``seq`` is kept.
    """
    long_rows = too_long(*columns)
    short = rows.where(~long_rows)
    rejected = rows.where(long_rows).withColumn("reason", F.lit("too_long"))
    if key is not None:
        # last seq per key is combined map-side; the join back is split by
        # adaptive execution when one key holds many rows
        last = short.groupBy(key).agg(F.max("seq").alias("_last"))
        marked = short.join(last, key, "inner")
        rejected = rejected.unionByName(
            marked.where(F.col("seq") != F.col("_last")).drop("_last")
            .withColumn("reason", F.lit("duplicate_key")))
        short = marked.where(F.col("seq") == F.col("_last")).drop("_last")
    return short, rejected


def _create(spark: SparkSession, schema: str, location: str | None) -> None:
    """Create what is missing: the schema, the stored tables and the views of the published load."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.published (load_id BIGINT) USING parquet")
    columns = {name: ", ".join(f"{c} VARCHAR({MAX_VALUE_CHARS})" for c in cols)
               for name, cols in TABLE_COLUMNS.items()}
    columns["quarantine"] = "table_name STRING, seq BIGINT, reason STRING, row STRING"
    for name, ddl in columns.items():
        names = ", ".join(c.split()[0] for c in ddl.split(", "))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{name}_loads ({ddl}, load_id BIGINT) "
                  "USING parquet PARTITIONED BY (load_id)")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {schema}.{name} AS SELECT {names} FROM {schema}.{name}_loads "
                  f"WHERE load_id = (SELECT max(load_id) FROM {schema}.published)")


def publish(spark: SparkSession, schema: str, load_id: int) -> None:
    """Let the views show ``load_id``; this one row is the commit of a rebuild."""
    spark.range(1).select(F.lit(load_id).alias("load_id")).write.insertInto(f"{schema}.published")


def rebuild_catalog(spark: SparkSession, categories: DataFrame, brand_category: DataFrame,
                    offers: DataFrame, schema: str = DEFAULT_SCHEMA,
                    location: str | None = None) -> DataFrame:
    """Load the three catalog tables anew and return load counts.

    Returns ``(table_name, rows_written, rows_rejected)``, read from the
    written tables and the quarantine table.  Earlier loads stay as partitions.
    """
    _create(spark, schema, location)
    load_id = time.time_ns()  # later than every load before it, also those that never got published
    for name, rows in catalog_inputs(categories, brand_category, offers).items():
        cols = TABLE_COLUMNS[name]
        accepted, rejected = split_rows(rows, cols, TABLE_KEYS[name])
        accepted.select(*cols, F.lit(load_id)).write.insertInto(f"{schema}.{name}_loads")
        rejected.select(F.lit(name), "seq", "reason", F.to_json(F.struct(*cols)), F.lit(load_id)) \
            .write.insertInto(f"{schema}.quarantine_loads")
    publish(spark, schema, load_id)
    written = reduce(DataFrame.unionByName, (spark.table(f"{schema}.{name}").agg(
        F.count("*").alias("rows_written")).withColumn("table_name", F.lit(name)) for name in TABLE_COLUMNS))
    rejected = (spark.table(f"{schema}.quarantine").groupBy("table_name")
                .agg(F.count(F.lit(1)).alias("rows_rejected")))
    return (written.join(rejected, "table_name", "left")
            .select("table_name", "rows_written",
                    F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected")))


def load_table(spark: SparkSession, rows: DataFrame, table: str,
               schema: str = DEFAULT_SCHEMA) -> None:
    """Append ``rows`` to one of the catalog tables, binding columns by name.

    Surplus columns are ignored, a missing column is an error, and an
    unknown table name raises instead of being skipped.
    """
    if table not in TABLE_COLUMNS:
        raise ValueError(f"unknown catalog table {table!r}; expected one of {list(TABLE_COLUMNS)}")
    missing = [c for c in TABLE_COLUMNS[table] if c not in rows.columns]
    if missing:
        raise ValueError(f"rows for {table!r} lack columns {missing}")
    shown = spark.table(f"{schema}.published").agg(F.max("load_id")).first()[0]
    rows.select(*TABLE_COLUMNS[table], F.lit(shown)).write.insertInto(f"{schema}.{table}_loads")


def load_csv_table(spark: SparkSession, path: str, table: str,
                   schema: str = DEFAULT_SCHEMA) -> None:
    """Read a headed CSV with the table's columns as text and append it by name."""
    from pyspark.sql import types as T

    from offerlens.sources.csv_files import read_csv
    header = spark.read.option("header", "true").csv(path).columns
    csv_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    load_table(spark, read_csv(spark, path, csv_schema), table, schema)


def table_sql(spark: SparkSession, query: str, **args) -> DataFrame:
    """Run a parameterised SQL statement over the catalog tables."""
    return spark.sql(query, args=args or None)
