"""Mix sources to target weights along a training curriculum.

Each source has a weight that runs linearly from a start to an end value while
training goes on.  Its integral sets how many words the source supplies in all,
and the share supplied up to a moment is the source's demand curve.  Documents
of a source are laid end to end in shuffled order; inverting the demand curve
at a document's place gives the moment at which training reaches it.  Sorting
all documents by that moment yields the mixed training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import running_total, stored, word_count

KEY = ("doc_id", "source", "text_hash")


def source_targets(sizes: DataFrame, schedule: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Words to take per source, for ``sizes`` (source, source_size) and ``schedule``.

    All sizes together are shared out by mean weight.  A source stops at
    ``max_repeats`` times its size and the excess goes to the others, by weight,
    until none is above its limit.  Each pass sums one row per source and hands
    two totals to the driver.  A source missing from ``schedule`` weighs nothing.
    """
    rows = stored(sizes.join(schedule.withColumnRenamed("source", "_source"),
                             F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.coalesce("start_weight", F.lit(0.0)).alias("start_weight"),
        F.coalesce("end_weight", F.lit(0.0)).alias("end_weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("limit")), "source-weights")
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    total = rows.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full = 0.0, -1
    while True:
        over = weight * level > F.col("limit")
        n, spent, free = rows.agg(
            F.count_if(over), F.coalesce(F.sum(F.when(over, F.col("limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, weight)), F.lit(0.0))).first()
        if n == full or not free:
            break
        level, full = (total - spent) / free, n
    return rows.withColumn("target", F.least(F.col("limit"), weight * F.lit(level))).drop("limit")


def _moment(done: Column) -> Column:
    """When, from 0 to 1, a source has supplied the share ``done`` of its words."""
    start, end = F.col("start_weight"), F.col("end_weight")
    area = done * (start + end) / 2
    root = F.sqrt(start * start + 2 * (end - start) * area)
    return F.when(area > 0, F.least(F.lit(1.0), 2 * area / (start + root))).otherwise(F.lit(0.0))


def plan_mix(docs: DataFrame, schedule: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Decide how often and when training reads each document.

    ``docs`` needs doc_id, source and text; ``schedule`` has source,
    start_weight and end_weight.  Returns one row per distinct (doc_id, source,
    text_hash) with n_rows, size (words), source_size, target (words wanted of
    its source) and moments, the sorted times in [0, 1] at which it is read: none
    if the mix leaves it out, at most ``max_repeats``.  Whole documents are
    taken, so a source misses its target by at most half of one document.
    Null texts have no words; a null source is a source of its own; repeated rows
    are planned alike.  The same input gives the same plan.
    """
    light = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                        word_count(F.col("text")).alias("size"))
    rows = light.groupBy(*KEY).agg(F.first("size").alias("size"), F.count("*").alias("n_rows")) \
        .withColumn("block", F.col("size") * F.col("n_rows")) \
        .withColumn("draw", F.xxhash64(*KEY))
    placed = running_total(rows, ["draw", *KEY[::2]], "block", "place", within="source",
                           name="mix-places")
    sizes = placed.groupBy("source").agg(F.sum("block").alias("source_size"))
    targets = stored(source_targets(sizes, schedule, max_repeats), "mix-targets") \
        .withColumnRenamed("source", "_source")
    middle = F.col("place") + F.col("block") / 2
    passes = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.ceil(
        (F.col("target") - middle) / F.col("source_size")).cast("int"))).otherwise(F.lit(0))

    def at(done_passes: Column) -> Column:
        return _moment((F.col("place") + done_passes * F.col("source_size")) / F.col("target"))

    return placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        *KEY, "n_rows", "size", "source_size", "target",
        F.when(passes > 0, F.transform(F.sequence(F.lit(0), passes - 1), at))
        .otherwise(F.array().cast("array<double>")).alias("moments"))


def mix(docs: DataFrame, schedule: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Return the rows of ``docs`` in mixed training order, repeated or left out as planned."""
    return follow_plan(docs, plan_mix(docs, schedule, max_repeats))


def follow_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``mix`` by a ``plan`` that ``plan_mix`` made for ``docs``."""
    plan = plan.where(F.size("moments") > 0).select(
        *(F.col(c).alias(f"_{c}") for c in KEY), F.explode("moments").alias("_moment"))
    same = F.xxhash64("text") == F.col("_text_hash")
    for c in ("doc_id", "source"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (docs.join(plan, same).repartitionByRange("_moment", "_text_hash")
            .sortWithinPartitions("_moment", "_text_hash").select(*docs.columns))


def alternating_schedule(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """A schedule that gives sources, in name order with null last, ``weights`` in turn.

    Weights are means over training: the lightest sources fade to half of theirs
    and the heaviest grow by as large a part, so training ends on them.
    """
    sources = docs.select("source").distinct().withColumn("missing", F.col("source").isNull()) \
        .withColumn("one", F.lit(1))
    ranked = running_total(sources, ["missing", "source"], "one", "rank", name="source-ranks")
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("rank", F.lit(len(weights))).cast("int"))
    change = F.when(weight == max(weights), 0.5).when(weight == min(weights), -0.5).otherwise(0.0)
    return ranked.select("source", (weight * (1 - change)).alias("start_weight"),
                         (weight * (1 + change)).alias("end_weight"))
