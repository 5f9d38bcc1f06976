"""Readable quality rules, learned from labelled documents by sequential covering.

A rule is a conjunction of thresholds on text statistics. Each round grows one on two thirds
of the labelled rows that no earlier rule covers, condition by condition, by information gain,
prunes it on the last third, and keeps it while it is precise enough. The ordered rules become
one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.text_statistics import with_statistics

#: Ratios that rules may test, as numerator and denominator among the text statistics.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_per_char": ("n_upper", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", None),
}


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.ratio]
        return values >= self.threshold if self.above else values < self.threshold

    def column(self) -> Column:
        value = ratio_column(self.ratio)
        return value >= F.lit(self.threshold) if self.above else value < F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.ratio} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def ratio_column(name: str) -> Column:
    top, bottom = RATIOS[name]
    if bottom is None:
        return F.col(top).cast("double")
    return F.col(top).cast("double") / F.greatest(F.col(bottom), F.lit(1)).cast("double")


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(table["words"]), bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> Condition | None:
    """The condition with the highest information gain for `bad` among the rows inside."""
    total_bad, total = bad[inside].sum(), inside.sum()
    base = np.log2(total_bad / total)
    best: tuple[float, Condition | None] = (1e-9, None)
    for name in RATIOS:
        values, target = table[name][inside], bad[inside]
        order = np.argsort(values, kind="stable")
        values, below_bad = values[order], np.cumsum(target[order])
        cut = np.flatnonzero(np.diff(values) > 0)
        if not len(cut):
            continue
        for above in (True, False):
            hit = total_bad - below_bad[cut] if above else below_bad[cut]
            size = total - cut - 1 if above else cut + 1
            gain = np.where(hit > 0, hit * (np.log2(np.maximum(hit, 1) / size) - base), 0)
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (gain[k], Condition(name, above, float((values[cut[k]] + values[cut[k] + 1]) / 2)))
    return best[1]


def _precision(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> float:
    hit = _covers(rule, table) & rows
    return (bad[hit].sum() + 0.5) / (hit.sum() + 1)


def learn_rules(
    table: dict[str, np.ndarray],
    bad: np.ndarray,
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_rows: int = 5,
) -> list[Rule]:
    """Ordered rules that cover the bad rows and few others."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    check = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules and (bad & left & ~check).sum() >= min_rows:
        grow, prune = left & ~check, left & check
        rule: Rule = ()
        while len(rule) < max_conditions:
            inside = _covers(rule, table) & grow
            if bad[inside].all():
                break
            condition = _best_condition(table, bad, inside)
            if condition is None:
                break
            rule += (condition,)
        while len(rule) > 1 and _precision(rule[:-1], table, bad, prune) >= _precision(rule, table, bad, prune):
            rule = rule[:-1]
        hit = _covers(rule, table) & left
        if not rule or hit.sum() < min_rows or bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rules_from_labels(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> list[Rule]:
    """Rules for documents whose label `quality` is 0, from at most `sample_rows` labelled rows.

    The sample has the smallest hashes of the id, so it is the same on every run. Rows without an
    id or a label are not used; without labelled documents there are no rules.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "doc_id")
    found = with_statistics(rows).select("doc_id", "quality", *[ratio_column(r).alias(r) for r in RATIOS]).toPandas()
    found = found.sort_values(["doc_id", *RATIOS], ignore_index=True)
    if found.empty:
        return []
    return learn_rules({r: found[r].to_numpy() for r in RATIOS}, found["quality"].to_numpy() == 0)


def rejected_by(rules: list[Rule]) -> Column:
    """Text of the first rule that fits a row of statistics, or null."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        fits = F.lit(True)
        for condition in rule:
            fits = fits & condition.column()
        out = F.when(fits, F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Documents with their statistics, `base_failed`, `rule` (the first that fits) and `kept`.

    A text of under 50 words, or with over half of its words in repeated three-word windows, fails
    whatever the learned rules say.
    """
    return (
        with_statistics(docs, text_col)
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
        .withColumn("rule", rejected_by(rules))
        .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    )
