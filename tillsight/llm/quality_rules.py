"""Quality rules learned from labelled documents: an ordered list of threshold conjunctions.

Sequential covering: grow a conjunction that covers many bad documents and few good ones, prune its
last conditions where held-back documents don't support them, set aside what it covers, and go on
until no rule is precise enough. The rules become one ordered Spark conditional expression. Every
step of the learning is a Spark aggregation over all labelled documents; only counts by feature and
bin, whose number is fixed, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.mixing import WHITE_SPACE
from tillsight.sources.store import cut_lineage

#: Shares of a document's words or characters, and means, that rules may put thresholds on.
FEATURES = ("n_words", "mean_word", "symbols", "marks", "capitals", "dup_lines", "repeats", "distinct")
_BINS = 16


class Condition(NamedTuple):
    """feature above (or else at or below) threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column, window: int) -> Column:
    """Number of words in runs of ``window`` words that are found twice or more."""

    def covered(runs: Column) -> Column:
        by_hash = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(by_hash, lambda s: _let(F.array_sort(F.transform(F.filter(s, lambda x, j: _twin(s, x, j)), lambda x: x["i"])), _cover))

    def _twin(s: Column, x: Column, j: Column) -> Column:
        same = lambda k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return same(j - 1) | same(j + 1)

    def _cover(starts: Column) -> Column:
        step = lambda p, j: F.least(F.lit(window), F.coalesce(F.get(starts, j + 1) - p, F.lit(window)))
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda a, x: a + x)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.xxhash64(F.slice(h, i, window))))
    repeated = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) > window, repeated).otherwise(0)


def text_statistics(docs: DataFrame, window: int = 8) -> DataFrame:
    """doc_id, the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and FEATURES.

    Words are runs of anything but ASCII white space. word_chars: characters in words. n_symbols:
    characters of ``#*$%&|<>``. n_dup_lines: lines with a word that equal an earlier line.
    n_repeat_words: words in runs of ``window`` words found twice or more in the text, the first
    included. A null text counts as empty.
    """
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        F.filter(F.split("text", WHITE_SPACE), lambda w: w != "").alias("_words"),
        without(r"[#*$%&|<>]+").alias("n_symbols"),
        without(r"[!?]+").alias("_marks"),
        without(r"[A-ZÀ-Þ]+").alias("_capitals"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        _let(lines, lambda x: F.size(x)).alias("_lines"),
    )
    counted = split.select(
        "*",
        F.size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        _repeated_words(F.col("_words"), window).alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).alias("_distinct"),
    )
    per = lambda x, n: F.col(x) / F.greatest(F.col(n), F.lit(1))
    shares = {
        "mean_word": per("word_chars", "n_words"),
        "symbols": per("n_symbols", "word_chars"),
        "marks": per("_marks", "word_chars"),
        "capitals": per("_capitals", "word_chars"),
        "dup_lines": per("n_dup_lines", "_lines"),
        "repeats": per("n_repeat_words", "n_words"),
        "distinct": per("_distinct", "n_words"),
    }
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return counted.select("doc_id", *[F.col(c).cast("bigint").alias(c) for c in counts], *[v.alias(k) for k, v in shares.items()])


def _covered(conditions: list[Condition]) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in conditions], F.lit(True))


def _counts(labelled: DataFrame, cuts: dict[str, list[float]]) -> dict:
    """Rows by feature, bin and whether they are bad and held back."""
    below = lambda f, thresholds: F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < F.col(f)))
    bins = [F.struct(F.lit(f).alias("f"), below(f, thresholds).alias("b")) for f, thresholds in cuts.items()]
    rows = labelled.select("_bad", "_held", F.explode(F.array(*bins)).alias("x")).groupBy("x.f", "x.b", "_bad", "_held").count()
    return {(r["f"], r["b"], r["_bad"], r["_held"]): r["count"] for r in rows.collect()}


def learn_decision_list(
    labelled: DataFrame, bad: Column, precision: float = 0.9, least_rows: int = 5, most_conditions: int = 3
) -> list[list[Condition]]:
    """Ordered conjunctions that single out bad documents.

    labelled: doc_id and FEATURES, one row per labelled document. A third of the rows, chosen by hash,
    is held back: a rule keeps only the conditions that make it more precise there, and counts only if
    it covers ``least_rows`` bad documents at ``precision``. Learning ends with the first rule that
    doesn't; each rule takes away the rows it covers, so that comes. No bad rows, no rules.
    """
    rest = cut_lineage(labelled.select(*FEATURES, bad.alias("_bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("_held")))
    quantiles = [i / _BINS for i in range(1, _BINS)] + [0.97, 0.99]
    found = rest.where("_bad").agg(*[F.percentile_approx(f, F.array(*map(F.lit, quantiles)), F.lit(1000)).alias(f) for f in FEATURES]).first()
    good = rest.where("not _bad").agg(*[F.percentile_approx(f, F.array(*map(F.lit, quantiles)), F.lit(1000)).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted({float(x) for x in [*(found[f] or []), *(good[f] or [])]}) for f in FEATURES}
    rules: list[list[Condition]] = []
    if not all(found[f] for f in FEATURES):
        return rules
    while True:
        rule: list[Condition] = []
        steps: list[tuple[float, int]] = []  # on held-back rows, with ever more conditions: precision, bad rows
        while len(rule) < most_conditions:
            n = _counts(rest.where(_covered(rule)), cuts)
            best = max(_conditions(n, cuts, least_rows), default=None)
            if best is None or (steps and best[0] <= score):
                break
            score, condition, held = best
            rule.append(condition)
            steps.append(held)
            if held[0] == 1:
                break
        while len(steps) > 1 and steps[-1][0] <= steps[-2][0]:
            steps.pop()
        if not steps or steps[-1][0] < precision or steps[-1][1] < max(1, least_rows // 3):
            break
        rules.append(rule[: len(steps)])
        rest = rest.where(~_covered(rules[-1]))
    return rules


def _conditions(n: dict, cuts: dict[str, list[float]], least_rows: int):
    """Each possible condition with its score on the growing rows, and its precision and bad rows on the held-back ones."""
    for f, thresholds in cuts.items():
        for above in (True, False):
            for k, t in enumerate(thresholds):
                bins = range(k + 1, len(thresholds) + 1) if above else range(k + 1)
                total = lambda bad, held: sum(n.get((f, b, bad, held), 0) for b in bins)
                hits, misses = total(True, False), total(False, False)
                if hits >= least_rows:
                    # precision shrunk towards 0 for few rows, times a slowly growing reward for coverage
                    score = (hits / (hits + misses + 2)) ** 4 * hits**0.5
                    held_hits, held_misses = total(True, True), total(False, True)
                    yield score, Condition(f, above, t), (held_hits / max(1, held_hits + held_misses), held_hits)


def verdict(rules: list[list[Condition]]) -> Column:
    """False for documents that a rule covers, else true, as one ordered conditional expression."""
    out = None
    for rule in rules:
        out = F.when(_covered(rule), False) if out is None else out.when(_covered(rule), False)
    return F.lit(True) if out is None else out.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, least_words: int = 20, most_repeats: int = 30, **learning) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, kept and rule (the number of the rule that rejects it).

    docs: doc_id, text. labels: doc_id, quality (1 good, 0 bad); null labels are left out. Documents
    with fewer than ``least_words`` words, or with over ``most_repeats`` percent of them in repeated
    runs, fail the base rules and aren't kept; the learned list decides on the others. Empty and null
    texts have no words and fail.
    """
    statistics = cut_lineage(text_statistics(docs))
    known = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_id"), "quality")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    labelled = statistics.where(~failed).join(known, F.col("doc_id") == F.col("_id"))
    rules = learn_decision_list(labelled, F.col("quality") == 0, **learning)
    which = F.coalesce(F.lit(None).cast("int"), *[F.when(_covered(r), F.lit(i + 1)) for i, r in enumerate(rules)])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return statistics.select("doc_id", *counts, failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"), which.alias("rule"))
