"""Helpers shared by the training-data operators: stored steps and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import work_path

#: A run of characters between ASCII white space; what every operator here calls a word.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts lineage: a lost executor costs a re-read, and values that depend
    on partitioning stay as they were written.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use) -> Column:
    """Bind ``value`` once and return ``use(bound)``, so it is not evaluated again per use."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as a long; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, order: list[str], value: str, out: str,
                  within: str | None = None, name: str = "ordered") -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows in ``order``.

    Rows are range-partitioned by ``order`` and stored; only one total per
    range (and per ``within`` value, if given) is summed in one place, so no
    task sees more than its own range.
    """
    keys = [within] if within else []
    ranged = stored(df.repartitionByRange(*keys, *order)
                    .withColumn("_range", F.spark_partition_id()), name)
    here = Window.partitionBy(*keys, "_range").orderBy(*order)
    before = Window.partitionBy(*keys).orderBy("_range")
    totals = ranged.groupBy(*keys, "_range").agg(F.sum(value).alias("_total"))
    starts = totals.select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.col("_range").alias("_of"),
        (F.sum("_total").over(before) - F.col("_total")).alias("_before"))
    same = F.col("_range") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = F.sum(value).over(here.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)
    return (ranged.withColumn("_inside", inside).join(starts, same)
            .withColumn(out, F.col("_before") + F.col("_inside"))
            .drop("_range", "_of", "_before", "_inside", *(f"_{k}" for k in keys)))
