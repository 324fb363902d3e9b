"""Jobs over whole tables, with nulls and repeated texts, against plain loops."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from offerlens.llm import jobs, mixing
from tests.llm.test_substring_dedup import plain as without_repeats
from tests.llm.test_token_alignment import plain as aligned

digest = lambda text: sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").orderBy("doc_id")
    return [tuple(r) for r in rows.collect()]


def rows_of(job, spark, odd, *columns):
    return sorted(tuple(r) for r in job(spark, odd).select(*columns).collect())


def test_token_records(spark, odd, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(array("I", ids).tobytes())))
        start += len(ids)
    assert rows_of(jobs.token_records, spark, odd, "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_base_secrets(spark, odd, docs):
    rules = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    want = []
    for doc_id, text in docs:
        found = sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, group, least)) in enumerate(
            rules.items()) for m in re.finditer(pattern, text or "", re.A) if len(m[group]) >= least)
        count = lambda kind: sum(f[2] == kind for f in found)
        want.append((doc_id, *map(count, rules), digest(",".join(f"{k}:{a}:{b}" for a, _, k, b in found))))
    assert rows_of(jobs.document_secrets, spark, odd, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_mix_is_read_in_its_order(spark, odd):
    table = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    mixed = [(r["doc_id"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")))
             for r in mixing.mix(table, mixing.alternating_schedule(table)).select("doc_id", "text").collect()]
    taken = dict.fromkeys((r["doc_id"] for r in table.select("doc_id").collect()), 0)
    for doc_id, words in mixed:
        taken[doc_id] += words
    order = {doc_id: k for k, doc_id in enumerate(dict.fromkeys(doc_id for doc_id, _ in mixed))}
    assert order and rows_of(jobs.mixed_sources, spark, odd, "doc_id", "taken", "read_order") == sorted(
        (doc_id, words, order.get(doc_id)) for doc_id, words in taken.items())


def test_repeated_passages(spark, odd, docs):
    want = [(i, n, gone, digest(kept)) for i, n, gone, kept in without_repeats(docs, 20)]
    assert rows_of(jobs.repeated_passages, spark, odd, "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_aligned_tokens(spark, odd, docs):
    folder = os.environ["TOKENIZER_DIR"]
    want = [(*row[:5], *row[6:], digest(row[5]) if row[5] else "") for row in aligned(
        docs, (os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")))]
    assert rows_of(jobs.aligned_tokens, spark, odd, "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best",
                   "count_sum", "groups_sha256") == want


def test_pipeline_places_known_documents(spark, odd, docs):
    placed = corpus_pipeline.run(spark, odd)
    assert {"doc_id", "text", "source", "shard"} <= set(placed.columns)
    rows = placed.select("doc_id", "text", "shard").collect()
    assert rows and all(0 <= r["shard"] < jobs.SHARDS for r in rows)
    assert {(r["doc_id"], r["text"]) for r in rows} <= set(docs)
