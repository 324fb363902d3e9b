"""Assign documents to shards by descending a weighted hash tree.

The tree has regions, racks and shards.  At each level every child draws a
number from the hash of the document's key and the child's own path, scaled by
the child's weight; the smallest draw wins.  A draw depends on nothing else, so
when weights change, documents move only into or out of the subtrees whose
weights changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import let, running_total

#: A subtree by child name; a shard's number leads to its weight.
Tree = dict


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """A tree of ``shards`` equal shards in full racks and regions; the last may be part full."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region-{rack // racks}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """Add ``shard`` in a region of its own, so that documents move only into it."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node: Tree | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def choose_shard(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard in which the descent for ``key`` ends, as an integer."""
    children = [(name, node) for name, node in tree.items() if _weight(node) > 0]
    draws = []
    for k, (name, node) in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + 0.5) / 2.0**53
        draws.append(F.struct((-F.ln(uniform) / _weight(node)).alias("draw"), F.lit(k).alias("k")))
    ends = [choose_shard(key, node, f"{path}/{name}") if isinstance(node, dict)
            else F.lit(name).cast("int") for name, node in children]
    if len(children) == 1:
        return ends[0]

    def follow(won: Column) -> Column:
        chosen = F.when(won == 0, ends[0])
        for k, end in enumerate(ends[1:], 1):
            chosen = chosen.when(won == k, end)
        return chosen

    return let(F.array_min(F.array(*draws))["k"], follow)


def assign_shards(docs: DataFrame, tree: Tree, out: str = "shard") -> DataFrame:
    """Add ``out``, the shard of each row of ``docs`` by its doc_id.

    The document's id and the tree alone decide: repeated ids share a shard, and
    null ids share one.  A column named ``out`` in ``docs`` is replaced.
    """
    return docs.withColumn(out, choose_shard(F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                                             tree))


def number_slots(sharded: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: each row's place in its shard, from 0 without gaps, in ``order``."""
    rows = running_total(sharded.withColumn("_one", F.lit(1)), order, "_one", "slot",
                         within="shard", name="slots")
    return rows.withColumn("slot", F.col("slot").cast("long")).drop("_one")
