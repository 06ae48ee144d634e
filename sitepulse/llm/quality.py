"""Quality rules learned as a decision list.

Fixed base rules come first.  For the other documents, sequential covering
learns conjunctions of thresholds that single out documents labelled as poor:
a rule grows condition by condition on one part of the labelled rows, is pruned
on the other part, and the rows it covers are set aside before the next rule.
The list becomes one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.staging import staged

#: Shares that the learned conditions test, each from the counts of a text.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}


class Condition(NamedTuple):
    """``feature`` above (or not above) ``cut``."""

    feature: str
    above: bool
    cut: float


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur more than once."""

    def covered(grams: Column) -> Column:
        places = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def same(a: Column, b: Column) -> Column:
            return F.when(a["g"] == b["g"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))

        pairs = _let(places, lambda p: F.flatten(F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p)), same)))
        starts = F.array_sort(F.array_distinct(pairs))
        first = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

        def add(seen: Column, i: Column) -> Column:
            return F.struct((i + 5).alias("end"), (seen["total"] + i + 5 - F.greatest(seen["end"], i)).alias("total"))

        return F.aggregate(starts, first, add, lambda seen: seen["total"])

    grams = F.transform(F.sequence(F.lit(0), F.size(words) - 5), lambda i: F.xxhash64(*[words[i + k] for k in range(5)]))
    counted = _let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))
    return F.when(F.size(words) < 6, 0).otherwise(counted)


def text_counts(documents: DataFrame) -> DataFrame:
    """Counts that the rules use, per (doc_id, text); a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))

    def only(chars: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{chars}]+", "")).cast("long")

    of_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = _let(
        lines,
        lambda s: F.struct(
            F.size(s).cast("long").alias("n_lines"), (F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines")
        ),
    )
    counted = documents.select(
        "doc_id", of_words.alias("w"), of_lines.alias("l"), only("#*$%&|<>").alias("n_symbols"), only("A-Z").alias("n_capitals")
    )
    return counted.select("doc_id", "w.*", "l.*", "n_symbols", "n_capitals")


def _with_shares(counts: DataFrame) -> DataFrame:
    return counts.withColumns({k: F.col(a) / F.greatest(F.col(b), F.lit(1)) for k, (a, b) in SHARES.items()})


def _cells(rows: DataFrame, bins: int) -> tuple[dict[str, list[float]], np.ndarray]:
    """Cuts per feature, and labelled rows counted by cell: bin numbers, then (good, poor) twice.

    A cell's rows are parted by a hash of their id into those rules grow on and
    those they are pruned on.
    """
    at = [i / bins for i in range(1, bins)] + [0.95, 0.98]
    found = rows.agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in SHARES]).first()
    cuts = {f: sorted(set(found[f] or [])) for f in SHARES}
    number = [sum((F.col(f) > c).cast("int") for c in cuts[f]) + F.lit(0) for f in SHARES]
    prune = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    held = [F.count(F.when((prune == p) & (F.col("poor") == q), 1)) for p in (False, True) for q in (0, 1)]
    keys = [n.alias(f) for f, n in zip(SHARES, number, strict=True)]
    cells = rows.groupBy(*keys).agg(*[h.alias(f"n{i}") for i, h in enumerate(held)]).collect()
    return cuts, np.array([tuple(c) for c in cells], dtype=float).reshape(-1, len(SHARES) + 4)


def learn_rules(
    rows: DataFrame, bins: int = 8, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.8, min_covered: int = 5
) -> list[list[Condition]]:
    """Decision list for ``poor`` (0 or 1) rows, from statistics over all labelled rows.

    Features are cut at ``bins`` quantiles, so only cell counts reach the
    Spark driver.  Without poor rows the list is empty.
    """
    cuts, cells = _cells(rows, bins)
    names = list(SHARES)
    tests = [(Condition(f, up, c), i, k) for i, f in enumerate(names) for k, c in enumerate(cuts[f]) for up in (True, False)]
    passes = {t: (cells[:, i] > k) == t.above for t, i, k in tests}

    def precision(covered: np.ndarray, first: int) -> float:
        good, poor = cells[covered, first].sum(), cells[covered, first + 1].sum()
        return float((poor + 0.5) / (good + poor + 1))

    grow, prune = len(names), len(names) + 2
    left = np.ones(len(cells), dtype=bool)
    rules: list[list[Condition]] = []
    while len(rules) < max_rules and len(cells):
        rule: list[Condition] = []
        covered = left.copy()
        while len(rule) < max_conditions:
            now = np.log(precision(covered, grow))
            gains = [
                (cells[covered & passes[t], grow + 1].sum() * (np.log(precision(covered & passes[t], grow)) - now), t)
                for t, _, _ in tests
            ]
            gain, best = max(gains, default=(0.0, None), key=lambda g: g[0])
            if best is None or gain <= 1e-9:
                break
            rule.append(best)
            covered = covered & passes[best]
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        reach = [left & np.logical_and.reduce([passes[t] for t in r]) for r in shorter]
        scored = [(precision(c, prune), -len(r), r, c) for r, c in zip(shorter, reach, strict=True)]
        best_score, _, rule, covered = max(scored, default=(0.0, 0, [], left), key=lambda s: s[:2])
        poor = cells[covered][:, [grow + 1, prune + 1]].sum()
        if not rule or best_score < min_precision or poor < min_covered:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """False for rows that a rule of the list covers, else true."""
    kept = F.lit(True)
    for rule in reversed(rules):
        tests = [F.col(t.feature) > t.cut if t.above else F.col(t.feature) <= t.cut for t in rule]
        covers = tests[0]
        for t in tests[1:]:
            covers = covers & t
        kept = F.when(covers, False).otherwise(kept)
    return kept


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base rule and verdict of every document.

    ``labels`` holds doc_id and quality (0 poor, 1 good; other values are left
    out).  Documents of under ten words, or with over a fifth of their words in
    repeated windows, fail the base rules.  A null text counts as empty.
    """
    counts = staged(text_counts(documents.select("doc_id", "text")), "quality-counts")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = _with_shares(counts).withColumn("base_failed", base_failed)
    poor = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (1 - F.col("quality")).alias("poor"))
    rules = learn_rules(rows.where(~base_failed).join(poor, "doc_id"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & verdict(rules)).alias("kept"),
    )
