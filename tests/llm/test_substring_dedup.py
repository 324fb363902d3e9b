"""Passage removal against a plain loop over all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from offerlens.llm import substring_dedup


def plain(rows, width):
    """Remove repeated windows with one dictionary of all windows seen."""
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - width + 1):
            window = tuple(words[at:at + width])
            if window in seen:
                gone.update(range(at, at + width))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        result.append((doc_id, len(words), len(gone), kept))
    return result


def removed(docs, width):
    return sorted((tuple(r) for r in substring_dedup.remove_repeats(docs, width).collect()),
                  key=lambda r: (r[0] is not None, r[0] or 0))


@pytest.mark.parametrize("width, block", [(3, 400), (20, 1 << 20)])
def test_equals_plain_loop(make_docs, monkeypatch, width, block):
    monkeypatch.setattr(substring_dedup, "BLOCK", block)
    rng = random.Random(7)
    passages = [" ".join(rng.choice("abcdefgh") * 2 for _ in range(30)) for _ in range(5)]
    rows = [(k, rng.choice([" ", "\n", " \t"]).join(
        rng.choice(passages) if rng.random() < .4 else " ".join(rng.choice("abcdéfgh") for _ in range(9))
        for _ in range(rng.randint(0, 9)))) for k in rng.sample(range(1000), 120)]
    rows += [(None, passages[0]), (-4, None), (-3, ""), (-2, " \n "), (-1, "x " * 500), (2000, "x " * 500)]
    assert removed(make_docs(rows).repartition(7), width) == plain(rows, width)


def test_equal_rows_keep_one_copy(make_docs):
    text = " ".join(map(str, range(25)))
    rows = removed(make_docs([(5, text)] * 4), 20)
    assert sorted(r[2] for r in rows) == [0, 25, 25, 25]


def test_empty_table_and_clashing_columns(make_docs):
    docs = make_docs([(1, "a b")]).withColumnsRenamed({"lang": "block", "source": "part"})
    assert removed(docs, 20) == [(1, 2, 0, "a b")]
    assert removed(docs.limit(0), 20) == []


def test_rolled_hash_depends_on_every_word():
    names = np.arange(1, 60, dtype=np.uint64)
    for width in (1, 2, 7, 20):
        whole = substring_dedup._rolled(names, width)
        assert len(set(whole[:60 - width].tolist())) == 60 - width
        for k in range(width):
            other = names.copy()
            other[5 + k] = 99
            assert substring_dedup._rolled(other, width)[5] != whole[5]
        alike = np.concatenate([names[10:40], names[10:40]])
        rolled = substring_dedup._rolled(alike, width)
        assert (rolled[:30 - width + 1] == rolled[30:60 - width + 1]).all()
