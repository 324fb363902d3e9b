"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from offerlens.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int]) -> dict[int, int]:
    ids = sorted(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("text", [None, "", " \n ", "One", "one two", "É x É x É x É", "a b c " * 40_000])
def test_fingerprint_equals_its_definition(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_groups_equal_brute_force(spark, make_docs):
    draw = random.Random(3)
    base = [[draw.choice("abcdefghij") + draw.choice("xyz") for _ in range(150)] for _ in range(12)]
    rows = [(None, "x")]
    for k in range(90):
        words = list(base[k % 12])
        for _ in range(draw.choice([0, 0, 1, 2, 5])):
            words[draw.randrange(150)] = "new"
        rows.append((k, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "\t"), (3, rows[4][1]), (300, "word " * 50_000)]
    got = simhash.near_duplicate_groups(make_docs(rows)).collect()
    assert len(got) == len(rows)
    by_row = dict(enumerate(rows))
    roots = brute_components({k: plain_fingerprint(r[1]) for k, r in by_row.items()})
    smallest: dict[int, int] = {}
    for k, (doc_id, _) in by_row.items():
        if doc_id is not None:
            smallest[roots[k]] = min(doc_id, smallest.get(roots[k], doc_id))
    want = sorted((repr(d), f"{plain_fingerprint(t):016x}", repr(smallest.get(roots[k])))
                  for k, (d, t) in by_row.items())
    assert sorted((repr(r[0]), r[1], repr(r[2])) for r in got) == want


def test_links_connect_every_pair_within_three_bits():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 2**63, 40, dtype=np.uint64)
    for _ in range(4):
        flips = np.uint64(1) << draw.integers(0, 64, len(prints)).astype(np.uint64)
        prints = np.unique(np.concatenate([prints, prints ^ flips, prints ^ np.uint64(7 << 30)]))
    prints = prints[:400]
    import pyarrow as pa
    batch = pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64))], ["fingerprint"])
    rows = np.concatenate([np.stack([b[c].to_numpy().view(np.uint64) for c in ("meeting", "member")])
                           for b in simhash._variants([batch])], axis=1)
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    parts = [pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in rows[:, k:k + 997]],
                                        ["meeting", "member"]) for k in range(0, rows.shape[1], 997)]
    links = [(a, b) for found in simhash._link_batches(parts)
             for a, b in zip(found["a"].to_pylist(), found["b"].to_pylist())]
    own = {int(p): k for k, p in enumerate(prints.view(np.int64))}
    root = list(range(len(prints)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 3
        root[find(own[a])] = find(own[b])
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    for a, b in zip(*np.nonzero(near)):
        assert find(a) == find(b)


def test_long_chain_has_one_root(spark):
    links = spark.range(306).selectExpr("id * 5 % 307 as a", "(id + 1) * 5 % 307 as b")
    assert {tuple(r) for r in simhash.connected(links).collect()} == {(k, 0) for k in range(1, 307)}


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (5, "p q r s t u"), (None, "z")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(repr(r["doc_id"]) for r in kept.collect()) == ["1", "5", "None"]


def test_empty_table(make_docs):
    assert simhash.near_duplicate_groups(make_docs([])).collect() == []
