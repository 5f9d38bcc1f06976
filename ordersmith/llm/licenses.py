"""License notices in documents: fixed phrases, and a set-similarity join with notice templates.

Both work on the words of a text in lower case; a word is a run of ASCII letters, ASCII digits and
characters beyond ASCII. The join takes every run of consecutive words half as long again as a template
as a text block, whatever the line breaks, and finds the blocks that contain enough of the template's
distinct words. Words are put in one global order, the rarest of the corpus first. A block can only reach the threshold if it has one of the first few words of
a template (prefix filter), enough words (length filter), and enough of them from the first shared
word on (positional filter); the overlap is counted for the blocks that pass. The templates are a
short list and part of the plan, so documents are neither shuffled nor copied.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices, in plain words, and their labels.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def plain_words(text: Column) -> Column:
    """Every word between one space before and one behind it: ` a  b  c `. No words: two spaces."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), BETWEEN_WORDS, "  ")), F.lit(" "))


def _has(words: Column, spaced: str) -> Column:
    """Whether `plain_words` contain ` spaced `. Looking without the frequent first space is faster."""
    return words.contains(spaced + " ") & words.contains(f" {spaced} ")


def _count(words: Column) -> Column:
    """Words in a piece of `plain_words`."""
    return F.when(F.trim(words) == "", 0).otherwise(
        F.octet_length(words) - F.octet_length(F.replace(words, F.lit("  "), F.lit(" "))) + 1
    )


def _phrase_places(words: Column, phrase: str) -> Column:
    """(number, first, last) of the places where the phrase's words stand, counted in words from 0."""
    spaced = phrase.replace(" ", "  ")
    parts = F.split(words, f" {spaced} ")
    return F.when(
        _has(words, spaced),
        F.struct(
            (F.size(parts) - 1).cast("long").alias("n"),
            _count(F.element_at(parts, 1)).cast("long").alias("first"),
            (_count(words) - _count(F.element_at(parts, -1)) - len(phrase.split())).cast("long").alias("last"),
        ),
    )


def _global_order(words: DataFrame, known: Sequence[str]) -> list[str]:
    """The known words, those in the fewest documents first."""
    own = F.array_intersect(F.array(*map(F.lit, known)), F.split("words", " "))
    found = words.select(F.explode(own).alias("word")).groupBy("word").count().collect()
    documents = {r["word"]: r["count"] for r in found}
    return sorted(known, key=lambda w: (documents.get(w, 0), w))


def _overlap(block: Column, own: list[str], needed: int) -> Column:
    """Words that a block shares with a template if that are `needed` at least, else 0."""
    template = F.array(*map(F.lit, own))
    prefix = F.array(*map(F.lit, own[: len(own) - needed + 1]))
    first = F.element_at(F.array_intersect(template, block), 1)
    rest = F.least(len(own) - F.array_position(template, first), F.size(block) - F.array_position(block, first)) + 1
    shared = F.size(F.array_intersect(template, block))
    return F.when((F.size(block) >= needed) & F.arrays_overlap(prefix, block), F.when((rest >= needed) & (shared >= needed), shared)).otherwise(0)


def _best_run(parts: Column, everything: Column, own: list[str], needed: int, size: int) -> Column:
    """Most words that a run of `size` consecutive parts shares with a template, 0 below `needed`.

    Only runs with one of the template's first words can reach `needed`. The words around each such
    place are tested together before the runs that hold it are.
    """
    prefix = F.array(*map(F.lit, own[: len(own) - needed + 1]))

    def shared(begin: Column, length: Column | int) -> Column:
        block = F.array(F.array_intersect(everything, F.slice(parts, begin, length)))
        return F.get(F.transform(block, lambda b: _overlap(b, own, needed)), F.lit(0))

    def around(place: Column) -> Column:
        begin = F.greatest(place - size + 1, F.lit(1))
        runs = F.transform(F.sequence(begin, place), lambda start: shared(start, size))
        return F.when(shared(begin, place + size - begin) > 0, F.array_max(runs)).otherwise(0)

    places = F.array_compact(F.transform(parts, lambda word, i: F.when(F.array_contains(prefix, word), i + 1)))
    return F.coalesce(F.array_max(F.transform(places, around)), F.lit(0))


def scan(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    `n_base` counts all places of `PHRASES`; `first_word` and `last_word` are the smallest and
    largest start of one. `labels` adds those of the templates of which some run of words, half as long
    again as the template, has at least the share `containment` of the distinct words; `score` is the
    highest such share, 1 for a phrase, or 0. Labels are distinct, sorted and joined by commas. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("words", plain_words(F.col("text")))
    order = _global_order(rows, sorted({w for _, notice in templates for w in notice.split()}))
    everything = F.array(*map(F.lit, order))
    notices = []
    for label, notice in templates:
        own = sorted(set(notice.split()), key=order.index)
        notices.append((label, own, math.ceil(containment * len(own) - 1e-9), math.ceil(1.5 * len(notice.split()))))
    # A document that misses a template as a whole need not be searched for it.
    together = F.array_intersect(everything, F.split("words", " "))
    may_match = F.transform(F.array(together), lambda b: F.array(*[_overlap(b, own, n) > 0 for _, own, n, _ in notices]))
    shares = [
        F.when(F.get("may_match", F.lit(i)), _best_run(F.col("parts"), everything, own, needed, size)).otherwise(0) / len(own)
        for i, (_, own, needed, size) in enumerate(notices)
    ]
    places = [_phrase_places(F.col("words"), p).alias(f"p{i}") for i, p in enumerate(PHRASES)]
    found = rows.select("id", _count(F.col("words")).cast("long").alias("n_words"), *places, "words", F.get(may_match, F.lit(0)).alias("may_match"))
    found = found.withColumn("parts", F.when(F.array_contains("may_match", True), F.split(F.trim("words"), " +")))
    found = found.withColumn("shares", F.array(*shares)).drop("words", "parts", "may_match")
    each = [F.col(f"p{i}") for i in range(len(PHRASES))]
    base = [F.when(p.isNotNull(), F.lit(label)) for p, label in zip(each, PHRASES.values())]
    similar = [F.when(F.get("shares", F.lit(i)) > 0, F.lit(label)) for i, (label, *_) in enumerate(notices)]

    def joined(labels: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")

    return found.select(
        "id",
        "n_words",
        reduce(Column.__add__, [F.coalesce(p["n"], F.lit(0)) for p in each]).cast("long").alias("n_base"),
        F.least(*[p["first"] for p in each]).alias("first_word"),
        F.greatest(*[p["last"] for p in each]).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(base + similar).alias("labels"),
        F.when(F.coalesce(*each).isNotNull(), 1.0).otherwise(F.array_max("shares")).cast("double").alias("score"),
    )
