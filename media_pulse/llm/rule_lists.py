"""Quality rules learned as a decision list over document statistics.

Statistics, learning and the finished rules are DataFrame expressions only.  Sequential covering
adds one rule at a time: a conjunction of thresholds grows while it gets purer on one part of the
labelled documents, is pruned on the other part, and the documents it covers are set aside.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from media_pulse.session import checkpointed

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Most labelled documents that rules are learned from, chosen by a hash of their statistics.
MAX_EXAMPLES = 500_000
BINS = 32
MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_PRECISION = 0.8
MIN_COVERED = 3

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"

#: Ratios that rules compare with thresholds, by name.
FEATURES: dict[str, str] = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    # Vocabulary grows more slowly than text, so long texts aren't measured by the plain share.
    "vocabulary_richness": "n_distinct_words / power(greatest(n_words, 1), 0.8)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    """Rejects the documents that meet all conditions."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        return reduce(Column.__and__, (c.column() for c in self.conditions))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, given the hashes of a text's words."""
    size = WINDOW_WORDS

    def of_windows(windows: Column) -> Column:
        def of_sorted(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda w, i: (
                F.coalesce(w["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
                | F.coalesce(w["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False))))
            starts = F.sort_array(F.transform(twice, lambda w: w["at"]))
            start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
            return F.aggregate(starts, start, lambda held, at: F.struct(
                (at + size).alias("end"),
                (held["total"] + F.least(F.lit(size), at + size - held["end"])).alias("total")),
                lambda held: held["total"])

        placed = F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            _let(F.sort_array(placed), of_sorted))

    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.xxhash64(
        *[F.get(hashes, i + k) for k in range(size)]))
    return F.when(F.size(hashes) <= size, F.lit(0)).otherwise(_let(windows, of_windows))


def document_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over each whole text; a null text has no words and no lines.

    One row per input row: the key, ``n_words`` (runs of anything but ASCII white space),
    ``word_chars``, ``n_symbols``, ``n_capitals`` (A-Z), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_distinct_words``, and ``n_repeat_words`` (words in
    8-word windows that occur twice or more in the text).
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    hashes = F.transform(F.filter(F.split(whole, f"[{_SPACE}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")

    def without(characters: str) -> Column:
        return F.length(F.translate(whole, characters, ""))

    counted = docs.select(
        F.col(key).alias("key"),
        F.struct(F.length(whole).alias("all"), without(_SPACE).alias("worded"), without(_SYMBOLS).alias("plain"),
                 without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("small")).alias("chars"),
        _let(hashes, lambda h: F.struct(F.size(h).alias("n"), F.size(F.array_distinct(h)).alias("distinct"),
                                        _repeated_words(h).alias("repeated"))).alias("words"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"))
    return counted.selectExpr(
        f"key AS `{key}`", "cast(words.n AS long) AS n_words", "cast(chars.worded AS long) AS word_chars",
        "cast(chars.all - chars.plain AS long) AS n_symbols", "cast(chars.all - chars.small AS long) AS n_capitals",
        "cast(lines.n AS long) AS n_lines", "cast(lines.n - lines.distinct AS long) AS n_dup_lines",
        "cast(words.distinct AS long) AS n_distinct_words", "cast(words.repeated AS long) AS n_repeat_words")


def fails_base() -> Column:
    """Too short, or too much of it repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def learn_rules(examples: DataFrame, label: str = "label", max_rules: int = MAX_RULES,
                max_examples: int = MAX_EXAMPLES) -> list[Rule]:
    """Rules that reject documents labelled 0 and spare those labelled 1, in order.

    ``examples``: statistics with a label; null labels are left out.  Each round only brings counts
    by feature and bin to the driver.  Without examples of both labels there are no rules.
    """
    names = list(FEATURES)
    rows = examples.where(F.col(label).isin(0, 1)).select(
        (F.col(label) == 0).alias("poor"), *[F.expr(f"double({sql})").alias(f) for f, sql in FEATURES.items()])
    rows = checkpointed(rows.withColumn("order", F.xxhash64(*names)).orderBy("order").limit(max_examples))
    # Bins are cut between the quantiles of either class, so that a rare class is resolved too.
    steps = [i / BINS for i in range(BINS + 1)]
    cuts: dict[str, list[float]] = {f: [] for f in names}
    for found in rows.groupBy("poor").agg(*[F.percentile_approx(f, steps, 10_000).alias(f) for f in names]).collect():
        for f in names:
            cuts[f] = sorted({*cuts[f], *found[f]})
    binned = checkpointed(rows.select(
        "poor", *names, (F.pmod("order", F.lit(3)) != 0).alias("grow"),
        F.array(*[_bin(F.col(f), cuts[f]) for f in names]).alias("bins")))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        conditions = _grow(binned.where("grow"), names)
        rule = _prune(binned.where("not grow"), conditions) if conditions else None
        if rule is None:
            break
        rules.append(rule)
        binned = binned.where(~_on_values(rule.conditions))
    return rules


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many cuts lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _on_values(conditions: tuple[Condition, ...] | list[Condition]) -> Column:
    """The conditions on columns that hold the features' values."""
    return reduce(Column.__and__, (F.col(c.feature) > c.threshold if c.above else F.col(c.feature) <= c.threshold
                                   for c in conditions), F.lit(True))


def _grow(rows: DataFrame, names: list[str]) -> list[Condition]:
    """Add the condition with the highest information gain until the rule covers no good document.

    A threshold lies halfway between the closest values on its two sides.
    """
    conditions: list[Condition] = []
    while len(conditions) < MAX_CONDITIONS:
        counts = rows.where(_on_values(conditions)).select(
            "poor", F.posexplode(F.arrays_zip("bins", F.array(*names).alias("values"))).alias("feature", "own")).groupBy(
            "feature", F.col("own.bins").alias("bin")).agg(
            F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good"),
            F.min("own.values").alias("low"), F.max("own.values").alias("high")).collect()
        poor, good = (sum(c[k] for c in counts if c.feature == 0) for k in ("poor", "good"))
        if not poor or not good:
            break
        before, best = math.log2(poor / (poor + good)), (0.0, None)
        for number, name in enumerate(names):
            own = sorted((c for c in counts if c.feature == number), key=lambda c: c.bin)
            p = g = 0
            for here, following in zip(own, own[1:]):
                p, g = p + here.poor, g + here.good
                threshold = (here.high + following.low) / 2
                for above, covered, spared in ((False, p, g), (True, poor - p, good - g)):
                    if covered:
                        gain = covered * (math.log2(covered / (covered + spared)) - before)
                        best = max(best, (gain, Condition(name, above, threshold)), key=lambda b: b[0])
        if best[1] is None:
            break
        conditions.append(best[1])
    return conditions


def _prune(rows: DataFrame, conditions: list[Condition]) -> Rule | None:
    """The shortest start of the rule that is as precise as any on unseen documents."""
    starts = [conditions[:k] for k in range(1, len(conditions) + 1)]
    found = rows.agg(*[F.count_if(_on_values(s) & (F.col("poor") == poor)) for s in starts for poor in (True, False)]).first()
    worth = [((found[2 * k] + 1) / (found[2 * k] + found[2 * k + 1] + 2), -k) for k in range(len(starts))]
    score, k = max(worth)
    covered = found[-2 * k]
    return Rule(tuple(starts[-k])) if score >= MIN_PRECISION and covered >= MIN_COVERED else None


def verdict(rules: list[Rule]) -> Column:
    """Whether a document passes: an ordered conditional expression over its statistics."""
    if not rules:
        return F.lit(True)
    return reduce(lambda chain, rule: chain.when(rule.column(), F.lit(False)), rules[1:],
                  F.when(rules[0].column(), F.lit(False))).otherwise(F.lit(True))
