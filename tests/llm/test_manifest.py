"""Merkle manifest against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from offerlens.llm import manifest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain(nodes):
    """Root of a list of digests, and for every one the siblings on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = k // 16 * 16
            paths[leaf].append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + 16])))
            at[leaf] = k // 16
        nodes = [H(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 16, None: 17}, {"b": 300, "": 1, "é": 4, None: 1, "B": 2},
                                    {str(k): 1 + k % 3 for k in range(40)}])
def test_equals_plain_tree(spark, counts):
    rows = [(source, k * 7 % n if n % 7 else k, H(str(source), str(k))) for source, n in counts.items() for k in range(n)]
    found = manifest.build_manifest(spark.createDataFrame(rows, "source string, doc_id long, digest string").repartition(5))
    found = {(r["source"], r["doc_id"]): r for r in found.withColumn("folded", manifest.fold(
        F.col("digest"), F.col("path"))).collect()}
    assert len(found) == len(rows)
    sources = sorted(counts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain([d for _, _, d in sorted(r for r in rows if r[0] == s)]) for s in sources}
    root, above = plain([trees[s][0] for s in sources])
    for source, over in zip(sources, above):
        for doc_id, path in enumerate(trees[source][1]):
            row = found[source, doc_id]
            assert (row["subroot"], row["root"], row["folded"]) == (trees[source][0], root, root)
            assert [tuple(s) for s in row["path"]] == path + over


def test_digest_tells_nulls_and_lengths(spark):
    row = spark.sql("select 12 id, null a, 'é' b, '' c").select(manifest.record_digest("id", "a", "b", "c"))
    assert row.first()[0] == H("2:12", "-", "2:é", "0:")


def test_repeated_null_and_no_rows(spark):
    schema = "source string, doc_id long, digest string"
    same = spark.createDataFrame([("s", 1, H("x"))] * 3 + [("s", None, H("y"))], schema)
    rows = manifest.build_manifest(same).collect()
    assert {r["root"] for r in rows} == {H(H("y"), *[H("x")] * 3)} and len(rows) == 4
    assert manifest.build_manifest(same.limit(0)).collect() == []


def test_a_changed_document_does_not_verify(spark):
    leaves = spark.range(40).select(F.lit("s").alias("source"), F.col("id").alias("doc_id"),
                                    manifest.record_digest("id").alias("digest")) \
        .withColumn("received", F.when(F.col("doc_id") == 17, F.sha2(F.lit("other"), 256)).otherwise(F.col("digest")))
    rows = manifest.verify(manifest.build_manifest(leaves)).collect()
    assert [r["doc_id"] for r in rows if not r["verified"]] == [17]
