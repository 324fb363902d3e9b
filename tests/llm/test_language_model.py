"""The language model tells contexts and words apart however many there are."""

from __future__ import annotations

import random
from collections import Counter
from math import log10
from zlib import crc32

import pytest

from offerlens.llm import language_model

HELD_OUT = [k for k in range(10_000) if crc32(str(k).encode()) % 7 == 2]


@pytest.fixture(scope="module")
def pair_docs(make_docs):
    """Made-up texts in which only the pair of words before it tells "yes" from "no".

    Of the held-out documents, every second one has the two exchanged.
    """
    draw = random.Random(3)
    answer = {(a, b): draw.random() < 0.5 for a in range(200) for b in range(200)}
    swapped, rows = set(HELD_OUT[::2]), []
    for k in range(3000):
        pairs = [(draw.randrange(200), draw.randrange(200)) for _ in range(100)]
        rows.append((k, " ".join(f"a{a} b{b} {'yes' if answer[a, b] != (k in swapped) else 'no'}"
                                 for a, b in pairs) + f" only{k} rare{k % 900}"))
    return make_docs(rows).repartition(2)


def test_many_pairs_keep_weights_of_their_own(pair_docs):
    scores = {r["doc_id"]: r["score"] for r in language_model.score_held_out(pair_docs).collect()}
    assert len(scores) == 3000
    right, wrong = ([scores[k] for k in part if k < 3000] for part in (HELD_OUT[1::2], HELD_OUT[::2]))
    # log10 by which a right answer is likelier than a wrong one
    assert (sum(right) / len(right) - sum(wrong) / len(wrong)) / 100 > 0.4


def test_counts_and_base_score_follow_their_definition(pair_docs):
    texts = {r["doc_id"]: r["text"].lower().split() + [""] for r in pair_docs.collect()}
    seen = Counter(w for k, text in texts.items() if crc32(str(k).encode()) % 7 != 2 for w in text)
    total = sum(seen.values())
    rows = language_model.score_held_out(pair_docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"]) == (len(text), total)
        assert r["n_known"] == sum(seen[w] > 0 for w in text)
        assert r["base_score"] == pytest.approx(
            sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in text), abs=1e-6)


def test_empty_texts_and_tables(make_docs):
    rows = language_model.score_held_out(make_docs([(1, None), (None, ""), (3, " one  two ")])).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 1, 3]
    assert language_model.score_held_out(make_docs([])).collect() == []
