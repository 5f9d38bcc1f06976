"""Document quality from a classifier and the record of the document's site.

A classifier gives each document a chance of being good and one of being toxic. The chances are
summed up for the corpus, for every site, and for every section of a site. Each level is shrunk
towards the one above it, so a site with few documents keeps close to the corpus and a large one
speaks for itself. A document's evidence is then combined with the odds of its section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.text_statistics import counts
from ordersmith.llm.words import Words, mix, of_texts, slices
from ordersmith.session import checkpoint_root

FEATURES = 1 << 18
TARGETS = ("good", "toxic")
#: The corpus never weighs more than this many documents against a site's own.
MOST_STRENGTH = 1e4
_EDGES = np.array([0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 2.0, 3.0])


def _plain(text: bytes) -> bytes:
    """A-Z in lower case, and spaces for ASCII punctuation, so that a word is the same anywhere."""
    return text.lower().translate(_WORD_BYTES)


_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() or b == 10 else 32 for b in range(256))


def features(words: Words, shape: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs: the distinct words of each text, and its shape ratios in steps."""
    text = np.repeat(np.arange(len(words.texts)), np.diff(words.first))
    found = [(text, words.hashes % np.uint64(FEATURES))]
    stats = counts(shape)
    size, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    ratios = [
        stats["n_symbols"] / size,
        stats["n_marks"] / size,
        stats["n_upper"] / chars,
        stats["n_repeat_words"] / size,
        stats["n_distinct_words"] / size,
        stats["n_dup_lines"] / np.maximum(stats["n_lines"], 1),
    ]
    for k, ratio in enumerate(ratios):
        step = np.searchsorted(_EDGES, ratio, "right") + 100 * (k + 1)
        found.append((np.arange(len(ratio)), mix(step.astype(np.uint64)) % np.uint64(FEATURES)))
    pairs = np.unique(np.concatenate([t.astype(np.uint64) * np.uint64(FEATURES) + f for t, f in found]))
    return (pairs // np.uint64(FEATURES)).astype(np.int64), (pairs % np.uint64(FEATURES)).astype(np.int64)


def fit(text: np.ndarray, feature: np.ndarray, targets: np.ndarray, rounds: int = 150, penalty: float = 0.1) -> np.ndarray:
    """Weights of logistic regressions, one column per target, with the intercepts in the last row.

    Only features that stand clearly more, or less, often in texts of the target than chance would
    have it take part. All others would let the regression learn single texts by heart.
    """
    n = len(targets)
    weights = np.zeros((FEATURES + 1, targets.shape[1]))
    texts_with = np.bincount(feature, minlength=FEATURES)
    for k in range(targets.shape[1]):
        target, own, scale = targets[:, k], weights[:, k], np.full(FEATURES + 1, 1e-8)
        share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
        own[-1] = np.log(share / (1 - share))
        surplus = np.bincount(feature, target[text], FEATURES) - texts_with * share
        telling = (texts_with >= 10) & (surplus**2 > 25 * texts_with * share * (1 - share))
        at, used = text[telling[feature]], feature[telling[feature]]
        for _ in range(rounds):
            error = 1 / (1 + np.exp(-(np.bincount(at, own[used], n) + own[-1]))) - target
            slope = np.append(np.bincount(used, error[at], FEATURES), error.sum()) + penalty * own
            scale += slope**2
            own -= 0.3 * slope / np.sqrt(scale)
    return weights


def _feature_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, text, feature) for slices of a text column."""
    for begin, shape in slices(column):
        yield begin, len(shape.texts), *features(of_texts([_plain(t) for t in shape.texts]), shape)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> np.ndarray:
    """Classifier weights from at most `sample_rows` labelled documents, those with the smallest hashed ids.

    `docs` has id and text, `labels` doc_id, quality and toxic. Without labelled documents every
    document comes out as good and not toxic.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("good"), F.max("toxic").cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = docs.join(F.broadcast(sample), docs["id"] == sample["doc_id"]).select("doc_id", "good", "toxic", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, n, text, feature in _feature_slices(batch.column(3)):
                ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                own = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(begin, n).columns[:3], own], names=["doc_id", "good", "toxic", "features"]
                )

    schema = f"doc_id {docs.schema['id'].dataType.simpleString()}, good double, toxic double, features array<int>"
    found = rows.mapInArrow(run, schema).toPandas().sort_values("doc_id", kind="stable")
    if found.empty:
        weights = np.zeros((FEATURES + 1, 2))
        weights[-1] = 5, -5
        return weights
    text = np.repeat(np.arange(len(found)), found["features"].map(len))
    return fit(text, np.concatenate(found["features"].to_list()), found[list(TARGETS)].to_numpy())


def document_chances(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(id, site, section, good, toxic) with the classifier's chances for every row of id, site, section and text."""
    rows = docs.select("id", "site", "section", "text")
    light = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, n, text, feature in _feature_slices(batch.column(3)):
                chances = [
                    pa.array(1 / (1 + np.exp(-(np.bincount(text, light[feature, k], n) + light[-1, k])))) for k in range(2)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(begin, n).columns[:3], *chances], names=["id", "site", "section", *TARGETS]
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, site string, section string, good double, toxic double")


def _logit(chance: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return F.log(bounded / (1 - bounded))


def _strength(mean: float, noisy: float, texts: float, groups: float, squares: float) -> float:
    """How many documents the prior of a level weighs, from how much its groups differ.

    `noisy` sums n * (share - mean)^2 over the groups. Groups that are all alike still differ by the
    chance of which documents they hold; only the spread beyond that counts (method of moments).
    """
    chance = mean * (1 - mean)
    room = texts - squares / max(texts, 1.0)
    spread = (noisy - max(groups - 1, 0) * chance) / room if room > 0 else 0.0
    return min(max(chance / max(spread, 1e-9) - 1, 1.0), MOST_STRENGTH)


def with_site_record(chances: DataFrame) -> DataFrame:
    """(id, site, section, good_score, toxic_score, kept): chances combined with the section's posterior.

    How strongly sites are shrunk is estimated from how much they differ beyond chance: if all are
    alike, the corpus speaks for each. A document is no part of the record that it is judged by, so
    the only one of a site keeps its own chance. It is kept if it is rather good than not and rather
    not toxic.
    """
    sections = chances.groupBy("site", "section").agg(F.count("*").alias("n"), *[F.sum(t).alias(t) for t in TARGETS])
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), *[F.sum(t).alias(t) for t in TARGETS])
    sums = [F.sum("n").alias("n"), F.count("*").alias("sites"), F.sum(F.col("n").cast("double") ** 2).alias("squares")]
    sums += [F.sum(t).alias(t) for t in TARGETS] + [F.sum(F.col(t) ** 2 / F.col("n")).alias(f"{t}_2") for t in TARGETS]
    corpus = sites.agg(*sums).first()
    records = sections.join(sites.withColumnsRenamed({"n": "site_n", **{t: f"site_{t}" for t in TARGETS}}), "site")
    records = records.withColumnsRenamed({t: f"section_{t}" for t in TARGETS})
    texts, scores = float(corpus["n"] or 0), []
    for t in TARGETS:
        mean = min(max((corpus[t] or 0.0) / texts if texts else 0.5, 1e-6), 1 - 1e-6)
        strength = _strength(mean, (corpus[f"{t}_2"] or 0.0) - texts * mean**2, texts, corpus["sites"], corpus["squares"] or 0.0)
        site = (F.col(f"site_{t}") - F.col(t) + strength * mean) / (F.col("site_n") - 1 + strength)
        record = (F.col(f"section_{t}") - F.col(t) + strength * site) / (F.col("n") - 1 + strength)
        odds = _logit(F.col(t)) + _logit(record) - float(np.log(mean / (1 - mean)))
        scores.append((1 / (1 + F.exp(-odds))).alias(f"{t}_score"))
    return chances.join(records, ["site", "section"]).select("id", "site", "section", *scores).withColumn(
        "kept", F.expr("good_score >= 0.5 AND toxic_score < 0.5")
    )


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    site_col: str,
    section_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document, see `with_site_record`. A null site or section counts as an empty name, a null text as empty."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((site_col, "site"), (section_col, "section"))],
        F.col(text_col).cast("string").alias("text"),
    )
    return with_site_record(document_chances(rows, train(rows, labels)).checkpoint())
