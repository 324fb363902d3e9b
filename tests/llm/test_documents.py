"""Mixing, sharding, quality rules and decontamination over small documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from offerlens.llm import decontaminate, mixing, quality, sharding


def rows_for_mixing():
    draw = random.Random(5)
    rows = [(k, "w " * draw.randrange(1, 60), draw.choice(["a", "a", "a", "b", "c", "é", None]))
            for k in range(900)]
    return rows + [(1000, None, "a"), (1001, "", "b"), (1002, "one two", "a"), (1002, "one two", "a"),
                   (None, "three words here", "c")]


def shares(sizes: dict, weights: dict, limit: int = 3) -> dict:
    """Targets by repeated resharing, one source at a time."""
    total, full, target = sum(sizes.values()), set(), {}
    while True:
        left = total - sum(limit * sizes[s] for s in full)
        free = sum(weights[s] for s in sizes if s not in full)
        target = {s: limit * sizes[s] if s in full else left * weights[s] / free for s in sizes}
        over = {s for s in sizes if target[s] > limit * sizes[s] + 1e-6}
        if not over:
            return target
        full |= over


def test_mix_meets_targets_and_repeats(make_docs):
    docs = make_docs(rows_for_mixing())
    plan = mixing.plan_mix(docs, mixing.alternating_schedule(docs)).collect()
    sizes, taken, told = Counter(), Counter(), {}
    for r in plan:
        sizes[r["source"]] += r["size"] * r["n_rows"]
        taken[r["source"]] += r["size"] * r["n_rows"] * len(r["moments"])
        told[r["source"]] = r["target"]
        assert len(r["moments"]) <= 3 and r["moments"] == sorted(r["moments"])
        assert all(0 <= m <= 1 for m in r["moments"])
    want = shares(sizes, dict(zip(["a", "b", "c", "é", None], [1, 2, 3, 1, 2])))
    for source in sizes:
        assert abs(told[source] - want[source]) < 1e-6 * want[source]
        assert abs(taken[source] - want[source]) <= 60
    assert sum(r["n_rows"] for r in plan) == docs.count()
    key = lambda r: (r["doc_id"] is None, r["doc_id"], r["moments"])
    again = mixing.plan_mix(docs.repartition(5), mixing.alternating_schedule(docs)).collect()
    assert sorted(map(key, again)) == sorted(map(key, plan))


def test_curriculum_moves_weight_over_time(spark, make_docs):
    docs = make_docs([(k, "w " * 10, "early" if k % 2 else "late") for k in range(600)])
    schedule = spark.createDataFrame([("early", 2.0, 0.0), ("late", 0.0, 2.0)],
                                     "source string, start_weight double, end_weight double")
    order = [r["source"] for r in mixing.mix(docs, schedule).collect()]
    assert len(order) == 600
    # shares follow the schedule's integral: three quarters by the middle
    assert abs(order[:300].count("early") - 225) < 10


def test_mix_returns_whole_rows_and_handles_empty(make_docs):
    docs = make_docs(rows_for_mixing())
    assert mixing.mix(docs, mixing.alternating_schedule(docs)).columns == docs.columns
    none = make_docs([])
    assert mixing.mix(none, mixing.alternating_schedule(none)).collect() == []


def test_new_region_takes_documents_only_into_itself(spark):
    tree = sharding.even_tree(24)
    docs = spark.range(24_000).withColumnRenamed("id", "doc_id")
    placed = sharding.assign_shards(docs, tree)
    grown = sharding.assign_shards(placed, sharding.with_new_region(tree, 24), "next").collect()
    assert {r["next"] for r in grown if r["next"] != r["shard"]} == {24}
    sizes = Counter(r["shard"] for r in grown)
    assert set(sizes) == set(range(24)) and max(sizes.values()) < 1.2 * 1000
    assert 800 < sum(r["next"] == 24 for r in grown) < 1130


def test_changed_weight_moves_nothing_between_other_subtrees(spark):
    tree = sharding.even_tree(24)
    heavier = {**tree, "region-1": {"rack-2": {**tree["region-1"]["rack-2"], 8: 3.0},
                                    "rack-3": tree["region-1"]["rack-3"]}}
    rows = sharding.assign_shards(sharding.assign_shards(
        spark.range(20_000).withColumnRenamed("id", "doc_id"), tree), heavier, "next").collect()
    moved = [(r["shard"], r["next"]) for r in rows if r["shard"] != r["next"]]
    assert moved and all(8 <= after < 16 for _, after in moved)
    assert all(after < 12 for before, after in moved if 8 <= before < 16)


def test_slots_have_no_gaps(make_docs):
    docs = make_docs([(k // 2, "x") for k in range(500)] + [(None, None)] * 3)
    rows = sharding.number_slots(sharding.assign_shards(docs, sharding.even_tree(5)), ["doc_id"]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 503 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1


def statistics(text: str | None) -> tuple:
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics_equal_their_definition(make_docs):
    draw = random.Random(2)
    texts = [None, "", " ", "a", "a b", "a a a", "a a a a", "a b c a b c", "x\nx\n\n \nx y\n", "\x0b#\x1cü|é ",
             " ".join(draw.choice("abcd") for _ in range(400)), "the same line again\n" * 2000]
    texts += [" ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(60))) for _ in range(80)]
    got = make_docs(enumerate(texts)).select("doc_id", quality.text_counts(F.col("text")).alias("c")) \
        .select("doc_id", "c.*").collect()
    for r in got:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                r["n_repeat_words"]) == statistics(texts[r["doc_id"]]), texts[r["doc_id"]]


def labelled_texts(first: int, count: int):
    """Made-up texts: the poor ones carry a symbol on every word."""
    draw = random.Random(first)
    rows = []
    for k in range(first, first + count):
        words = ["".join(draw.choice("etaoin") for _ in range(draw.randrange(2, 9))) for _ in range(80)]
        poor = k % 4 == 0
        rows.append((k, " ".join(w + "$" * poor for w in words), 0 if poor else 1))
    return rows


def test_learned_rules_hold_on_new_documents(spark, make_docs):
    known, new = labelled_texts(0, 400), labelled_texts(1000, 200)
    labels = spark.createDataFrame([(k, q) for k, _, q in known] + [(None, 0), (7, None), (99_999, 0)],
                                   "doc_id long, quality int")
    rules = quality.learn_rules(make_docs([r[:2] for r in known]), labels)
    assert rules
    judged = {r["doc_id"]: r for r in quality.judge(
        make_docs([r[:2] for r in new]), rules).select("doc_id", "judged.*").collect()}
    assert all(judged[k]["kept"] == bool(q) for k, _, q in new)
    assert judged[1000]["rejected_by"] == " and ".join(map(str, rules[0]))


def test_without_labels_only_fixed_checks_reject(spark, make_docs):
    docs = make_docs([(1, "w%d " * 3), (2, " ".join(map(str, range(60)))), (3, None)])
    rules = quality.learn_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rules == []
    assert {r["doc_id"]: r["kept"] for r in quality.judge(docs, rules).select("doc_id", "judged.*").collect()} == {
        1: False, 2: True, 3: False}


def covered_by_tiling(passage: list[str], text: list[str], shortest: int) -> int:
    """Greedy string tiling by trying every pair of places."""
    used_p, used_t, total = [False] * len(passage), [False] * len(text), 0
    while True:
        best = (0, 0, 0)
        for p in range(len(passage)):
            for t in range(len(text)):
                n = 0
                while (p + n < len(passage) and t + n < len(text) and passage[p + n] == text[t + n]
                       and not used_p[p + n] and not used_t[t + n]):
                    n += 1
                best = max(best, (n, -p, -t))
        if best[0] < shortest:
            return total
        n, p, t = best[0], -best[1], -best[2]
        used_p[p:p + n] = used_t[t:t + n] = [True] * n
        total += n


def test_tiling_equals_brute_force():
    draw = random.Random(11)
    for _ in range(150):
        passage = [draw.choice("abcde") for _ in range(draw.randrange(5, 25))]
        text = [draw.choice("abcde") for _ in range(20)] + passage[8:] + ["x"] + passage[:8]
        index = decontaminate.PassageIndex([(1, " ".join(passage))], 3)
        found = list(index.coverage(["", " ".join(text)]))
        want = covered_by_tiling(passage, text, 3)
        assert [f[:2] for f in found] == ([(1, 1)] if want else [])
        # equal longest runs may be marked in either order, which can change the rest a little
        assert not want or abs(found[0][2] - want) <= 3


def test_reordered_passages_are_found_and_clean_texts_stay(spark, make_docs):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(5))
    passages = [[word() for _ in range(30)] for _ in range(6)]
    clean = lambda n: [word() for _ in range(n)]
    docs = make_docs([
        (0, " ".join(clean(50) + passages[0] + clean(9))),
        (1, " ".join(passages[1][15:] + clean(20) + passages[1][:15]).upper() + "."),
        (2, " ".join(clean(20) + passages[2][:12] + clean(20))),
        (3, " ".join(clean(20_000) + passages[3])), (4, None), (5, ""), (0, "repeated id"),
        (None, " ".join(passages[4])), (None, "null id")])
    benchmark = spark.createDataFrame(
        [(k, " ".join(p), "x") for k, p in enumerate(passages)] + [(8, "too short", "x"), (9, None, None), (None, "", "x")],
        "item_id long, text string, doc_id string")
    for block in (16 << 20, 200):
        found = decontaminate.find_passages(docs, benchmark, block_bytes=block).collect()
        assert sorted((repr(r["doc_id"]), r["item_id"]) for r in found) == [
            ("0", 0), ("1", 1), ("3", 3), ("None", 4)]
        kept = decontaminate.drop_contaminated(docs, benchmark, block_bytes=block)
        assert kept.columns == docs.columns
        assert sorted(repr(r["text"])[:12] for r in kept.where("doc_id is null or doc_id != 2").collect()) \
            == ["''", "'null id'", "'repeated id", "None"]
    assert decontaminate.find_passages(make_docs([]), benchmark).collect() == []
    assert decontaminate.find_passages(docs, benchmark.limit(0)).collect() == []
