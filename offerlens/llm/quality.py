"""Keep or reject documents by a learned list of threshold rules.

A rule is a conjunction of thresholds on text statistics, such as "more than
0.8 symbols a word and under 6 letters a word".  Rules are learned from
labelled documents by sequential covering: grow a rule threshold by threshold
on one part of the labels, prune it on the other, set aside what it covers,
repeat.  The result is an ordered list that reads as text and runs as one
conditional Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import WORD, let, stored

#: What the rules may test: counts per word, so that long and short texts compare, and the length.
FEATURES = {
    "letters_per_word": "word_chars",
    "symbols_per_word": "n_symbols",
    "marks_per_word": "n_marks",
    "capitals_per_word": "n_capitals",
    "repeat_share": "n_repeat_words",
    "repeated_lines_per_word": "n_dup_lines",
    "words": None,
}


def _feature(name: str, counts: Column) -> Column:
    count = FEATURES[name]
    words = counts["n_words"]
    return F.try_divide(counts[count], words) if count else words.cast("double")


def _repeat_words(words: Column) -> Column:
    """Number of words that stand in a three-word window found more than once."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda x, i: (
            F.get(p, i - 1)["w"] == x["w"]) | (F.get(p, i + 1)["w"] == x["w"])))
        return F.size(F.array_distinct(F.flatten(F.transform(
            again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)))


def text_counts(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_marks and n_capitals as a struct.

    Whole texts are read; a null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(words, lambda w: F.struct(*(value.cast("long").alias(name) for name, value in {
        "n_words": F.size(w),
        "word_chars": F.char_length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeat_words(w),
        "n_marks": F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }.items())))


def base_failed(counts: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


@dataclass(frozen=True)
class Test:
    """One threshold on one feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, counts: Column) -> Column:
        value = _feature(self.feature, counts)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Test, ...]


def _all(tests: Rule, counts: Column) -> Column:
    held = F.lit(True)
    for test in tests:
        held = held & F.coalesce(test.holds(counts), F.lit(False))
    return held


def _best_test(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Test | None, float]:
    """The threshold that best separates poor from good rows, and its gain.

    Each row counts once per feature, in the bin between two cuts; the sums per
    bin, a few for each feature, are all that reaches the driver.
    """
    def bin_of(name: str) -> Column:
        value = _feature(name, F.col("counts"))
        return F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: value > cut))

    bins = [F.struct(F.lit(name).alias("name"), bin_of(name).alias("bin"))
            for name in FEATURES if cuts[name]]
    counts = rows.select("poor", F.inline(F.array(*bins))).groupBy("name", "bin").agg(
        F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good")).collect()
    best, best_gain = None, 0.0
    for name in FEATURES:
        own = [r for r in counts if r["name"] == name]
        poor, good = sum(r["poor"] for r in own), sum(r["good"] for r in own)
        if not poor:
            continue
        for k, cut in enumerate(cuts[name]):
            for above in (True, False):
                inside = [r for r in own if (r["bin"] > k) == above]
                p, n = sum(r["poor"] for r in inside), sum(r["good"] for r in inside)
                gain = p * (math.log2(p / (p + n)) - math.log2(poor / (poor + good))) if p else 0
                if gain > best_gain + 1e-9:
                    best, best_gain = Test(name, above, cut), gain
    return best, best_gain


def learn_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_rules: int = 8,
                max_tests: int = 4, min_precision: float = 0.9, min_covered: int = 5) -> list[Rule]:
    """Learn rules that name poor documents, from ``labels`` (doc_id, quality 0 or 1).

    At most ``max_labelled`` labels are used, chosen by a hash of doc_id.  Documents
    that fail the fixed checks of ``base_failed`` are left out, since the rules are
    for the rest.  A rule is kept if, on labels it was not grown from, at least
    ``min_precision`` of what it covers is poor; with no labels, or none of one
    kind, the list is empty and keeps everything.
    """
    sample = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").alias("_labelled"), (F.col("quality") == 0).cast("int").alias("poor")) \
        .orderBy(F.xxhash64("_labelled"), "poor").limit(max_labelled)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled"))
    counts = F.col("counts")
    rows = stored(known.select("poor", text_counts(F.col("text")).alias("counts"), (F.pmod(
        F.xxhash64("doc_id", F.lit("fold")), F.lit(3)) > 0).alias("grow")), "labelled") \
        .where(~base_failed(counts))
    shares = [k / 16 for k in range(17)]
    found = rows.groupBy("poor").agg(*(F.percentile_approx(_feature(name, counts), shares, 10_000)
                                       .alias(name) for name in FEATURES)).collect()
    seen = {name: sorted({float(v) for r in found for v in r[name] or []}) for name in FEATURES}
    # half way between values, so that a rule keeps its distance from both kinds
    cuts = {name: [(a + b) / 2 for a, b in zip(v, v[1:])] for name, v in seen.items()}
    rules: list[Rule] = []
    covered = F.lit(False)
    while len(found) == 2 and len(rules) < max_rules:
        left = rows.where(~covered)
        rule: Rule = ()
        while len(rule) < max_tests:
            test, _ = _best_test(left.where(F.col("grow") & _all(rule, counts)), cuts)
            if test is None:
                break
            rule += (test,)
        if not rule:
            break
        # prune: the shortest prefix that does best on the held-back labels
        poor, good = F.col("poor"), 1 - F.col("poor")
        ends = range(1, len(rule) + 1)
        sums = left.where(~F.col("grow")).agg(
            *(F.coalesce(F.sum(F.when(_all(rule[:k], counts), x)), F.lit(0)) for k in ends
              for x in (poor, good))).first()
        score = {k: (sums[2 * k - 2] + 1) / (sums[2 * k - 2] + sums[2 * k - 1] + 2) for k in ends}
        k = max(ends, key=lambda k: (round(score[k], 3), -k))
        poor_seen, good_seen = sums[2 * k - 2], sums[2 * k - 1]
        if poor_seen < min_covered or poor_seen < min_precision * (poor_seen + good_seen):
            break
        rules.append(rule[:k])
        covered = covered | _all(rule[:k], counts)
    return rules


def deciding_rule(rules: list[Rule], counts: Column) -> Column:
    """The first rule that holds, as text, or null where the document is to be kept."""
    decided = F.lit(None).cast("string")
    for rule in reversed(rules):
        decided = F.when(_all(rule, counts), F.lit(" and ".join(map(str, rule)))).otherwise(decided)
    return decided


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``judged`` to ``docs``: the text's counts, base_failed, rejected_by and kept.

    One expression yields them all, so a filter on ``judged.kept`` reads the text once.
    """
    def decide(counts: Column) -> Column:
        failed, rule = base_failed(counts), deciding_rule(rules, counts)
        return F.struct(counts.alias("counts"), failed.alias("base_failed"),
                        F.when(~failed, rule).alias("rejected_by"),
                        (~failed & rule.isNull()).alias("kept"))

    return docs.withColumn("judged", let(text_counts(F.col("text")), decide))
