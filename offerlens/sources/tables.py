"""Schemas and readers for the offer service's tables.

Every table is read with an explicit schema, so a changed or mistyped file
fails at the scan instead of silently re-typing columns downstream.  The
readers only declare the scan; Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from offerlens.session import table_path

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()
_VEC = T.ArrayType(T.FloatType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # the category taxonomy; parents are referenced by name
    "categories": _schema(("category_id", _S), ("product_category", _S),
                          ("is_child_category_to", _S), ("seq", _L)),
    # which categories a brand sells in
    "brand_category": _schema(("brand", _S), ("brand_category", _S), ("seq", _L)),
    # one raw offer at one retailer
    "offers": _schema(("offer", _S), ("retailer", _S), ("brand", _S), ("seq", _L)),
    # offers as they arrive, with delivery ids and landing files
    "offer_feed": _schema(("event_id", _L), ("published_at", _TS),
                          ("arrived_at", _TS), ("source", _S), ("offer", _S),
                          ("retailer", _S), ("brand", _S)),
    # the search request log
    "requests": _schema(("query_id", _L), ("session_id", _L), ("asked_at", _TS),
                        ("logged_at", _TS), ("query", _S), ("preset", _S),
                        ("k", _I)),
    # offers that users opened after a request
    "opened_offers": _schema(("click_id", _L), ("query_id", _L), ("offer_id", _S),
                             ("clicked_at", _TS)),
    # an export of the vector index
    "index_snapshot": _schema(("offer_id", _S), ("embedding", _VEC),
                              ("categories", _S), ("upserted_at", _TS)),
    # request vectors logged by the search service
    "request_vectors": _schema(("query_id", _L), ("embedding", _VEC)),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base_dir`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).offers``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
