"""Token alignment against plain loops over both encodings."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from offerlens.llm import token_alignment
from offerlens.llm.tables import stored


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(rows, files):
    """Align each text by its token ends, count pairs per document, and weigh them."""
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    sides = token_alignment.byte_level_side(files[0]), token_alignment.piece_side(files[1])
    result, corpus = [], Counter()
    for doc_id, text in rows:
        ids = (tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        spelled = [b"".join(side.spelled[i] for i in own) for side, own in zip(sides, ids)]
        if not text or spelled != [(" " + text).encode()] * 2:
            ids = [], []
        ends = []
        for side, own in zip(sides, ids):
            at, all_ends = 0, []
            for i in own:
                at += len(side.spelled[i])
                all_ends.append(at)
            ends.append(all_ends)
        groups, a, b = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            a2, b2 = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((ids[0][a:a2], ids[1][b:b2]))
            a, b = a2, b2
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        corpus.update(links.keys())
        told = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        result.append([doc_id, len(ids[0]), len(ids[1]), len(groups), sum(links.values()), told, links])
    highest = Counter()
    for (a, _), n in corpus.items():
        highest[a] = max(highest[a], n)
    return [(*row[:6], sum(t for p, t in row[6].items() if corpus[p] == highest[p[0]]),
             sum(t * corpus[p] for p, t in row[6].items())) for row in result]


def aligned(docs, files):
    found = stored(token_alignment.align(docs, *files), "aligned")
    return sorted(map(tuple, token_alignment.count_links(found, 32_000).collect()), key=str)


@pytest.mark.parametrize("piece", [50, 1 << 20])
def test_equals_plain_loop(make_docs, monkeypatch, files, piece):
    monkeypatch.setattr(token_alignment, "PIECE", piece)
    rng = random.Random(3)
    words = ["the", "naïve", "Straße", "東京都", "🙂🙂", "x" * 40, "3,141", "</s>", "<|endoftext|>", "don't", "a\tb",
             "▁", "\x00", "ﬁ", "=====" * 9]
    rows = [(k, "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  ", "\r\n"])
                        for _ in range(rng.randint(1, 30))).rstrip() + rng.choice(["", "", " "])) for k in range(60)]
    rows += [(100, None), (101, ""), (102, " "), (103, "\n"), (None, "the end"), (104, "the end"), (104, "the end")]
    assert aligned(make_docs(rows).repartition(5), files) == sorted(plain(rows, files), key=str)


def test_empty_table_and_clashing_columns(make_docs, files):
    docs = make_docs([(1, "a b")]).withColumnsRenamed({"lang": "block", "source": "pairs"})
    assert aligned(docs, files) == plain([(1, "a b")], files)
    assert aligned(docs.limit(0), files) == []
