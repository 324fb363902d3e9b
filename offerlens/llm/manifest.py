"""A Merkle tree over documents, with a proof for every one of them.

Each source has a tree over its documents by doc_id, and one more tree joins the
roots of the sources.  Sixteen neighbours become one node: the SHA-256 of their
digests as hex text.  A tree of one leaf is that leaf.

A node is labelled with the interval of leaf ranks that it covers.  An ancestor is
a node whose interval contains the other's; since a node of one level covers at
most ``FANOUT ** level`` ranks, containment is looked for only in the bucket that
the interval starts in.  The siblings of a node are what its parent's interval
holds beside the node's own.  So trees grow and proofs are attached by
aggregations and equi-joins with at most sixteen rows per key, however many
documents a source has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import running_total, stored

FANOUT = 16
STEPS = "array<struct<before:string,after:string>>"


def record_digest(*values: str) -> Column:
    """SHA-256 hex over all columns: ``-`` if null, else length in bytes, colon, value."""
    told = [F.col(v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in told)), 256)


def _grow(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """The nodes of all trees over ``leaves`` (tree, digest and others), level by level from the bottom.

    Nodes have tree, leaves (in the whole tree), bucket, low, high, digest and
    children; those of the lowest level keep the leaves' other columns.
    """
    sizes = leaves.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("leaves"))
    ranked = running_total(leaves.withColumn("_one", F.lit(1)), order, "_one", "low", within="tree", name="leaves")
    nodes = ranked.withColumn("high", F.col("low") + 1).drop("_one")
    levels, most = [], sizes.agg(F.max("leaves")).first()[0] or 0
    while not levels or most > FANOUT ** len(levels):
        width = FANOUT ** (len(levels) + 1)
        if levels:
            nodes = levels[-1].where(F.col("leaves") > FANOUT ** len(levels)).drop("bucket", "children")
        keys = ["tree"] + (["leaves"] if levels else [])
        others = [c for c in nodes.columns if c not in (*keys, "low")]
        grouped = nodes.groupBy(*keys, F.floor(F.col("low") / width).alias("bucket")).agg(
            F.array_sort(F.collect_list(F.struct("low", *others))).alias("children"))
        if not levels:
            grouped = grouped.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
        first, last = F.get("children", F.lit(0)), F.element_at("children", -1)
        levels.append(stored(grouped.select(
            "tree", "leaves", "bucket", first["low"].alias("low"), last["high"].alias("high"),
            F.when(F.col("leaves") == 1, first["digest"]).otherwise(
                F.sha2(F.array_join("children.digest", ""), 256)).alias("digest"), "children"), "tree-level"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree: tree, digest."""
    return reduce(DataFrame.unionAll, (
        nodes.where(F.col("leaves") <= FANOUT ** (k + 1)).select("tree", "digest") for k, nodes in enumerate(levels)))


def _siblings(children: Column, low: Column, high: Column) -> Column:
    """Digests that a parent's interval holds before and after the one from ``low`` to ``high``, as one step."""
    side = lambda keep: F.array_join(F.transform(F.filter(children, keep), lambda c: c["digest"]), "")
    return F.array(F.struct(side(lambda c: c["high"] <= low).alias("before"),
                            side(lambda c: c["low"] >= high).alias("after")))


def _prove(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``subroot`` and ``path``: their siblings on every level, the lowest first.

    ``above`` (tree, subroot, path) tells the root of each tree and the path over it.
    """
    above, proven = above.withColumnRenamed("tree", "_tree"), None
    for k in range(len(levels) - 1, -1, -1):
        nodes, width = levels[k], FANOUT ** (k + 2)
        top = nodes.where(F.col("leaves") <= FANOUT ** (k + 1)).join(
            above, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
        if proven is not None:
            parents = proven.select("subroot", *(F.col(c).alias(f"_{c}") for c in (
                "tree", "bucket", "low", "high", "children", "path")))
            inside = nodes.join(parents, F.col("tree").eqNullSafe(F.col("_tree"))
                                & (F.floor(F.col("low") / width) == F.col("_bucket"))
                                & (F.col("low") >= F.col("_low")) & (F.col("high") <= F.col("_high")))
            top = top.unionByName(inside.select(*nodes.columns, "subroot", F.concat(
                _siblings(F.col("_children"), F.col("low"), F.col("high")), "_path").alias("path")))
        proven = top
    leaf = F.col("leaf")
    return proven.withColumn("leaf", F.explode("children")).select("tree", "leaf.*", "subroot", F.when(
        F.col("leaves") == 1, F.col("path")).otherwise(
        F.concat(_siblings(F.col("children"), leaf["low"], leaf["high"]), "path")).alias("path"))


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Join ``leaves`` (source, doc_id, digest and others) into one tree and prove each of them.

    Adds subroot (of the source's tree), root, and path: per level the joined
    digests of the siblings before and after, so that ``fold(digest, path)`` is the
    root.  Sources are in byte order and documents by doc_id, both null first;
    documents that share an id are ordered by digest.  No column may be called
    tree, low, high, leaves, bucket, children, subroot, root or path.
    """
    levels = _grow(leaves.withColumnRenamed("source", "tree"), ["doc_id", "digest"])
    sources = _roots(levels).select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    joined = _grow(sources, ["source"])
    root = _roots(joined).first()
    above = _prove(joined, joined[0].sparkSession.range(1).select(
        F.lit(0).alias("tree"), F.lit("").alias("subroot"), F.array().cast(STEPS).alias("path")))
    return _prove(levels, above.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "path")) \
        .withColumn("root", F.lit(root and root["digest"])).withColumnRenamed("tree", "source").drop("low", "high")


def verify(manifest: DataFrame) -> DataFrame:
    """Check what arrived against ``build_manifest`` of leaves that have its digest in ``received``.

    Adds proof_sha256 (digest of all siblings on the path), folded_root (where the
    received digest leads) and verified (whether that is the root).
    """
    told = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return manifest.withColumn("proof_sha256", F.sha2(told, 256)) \
        .withColumn("folded_root", fold(F.col("received"), F.col("path"))) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
