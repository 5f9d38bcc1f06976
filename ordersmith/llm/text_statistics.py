"""Counts that describe the shape of whole texts, one row per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from ordersmith.llm.words import Words, mix, slices, with_string

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_distinct_words",
)


def _bytes_in(*groups: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(b"".join(groups))] = 1
    return table


_SYMBOLS = _bytes_in(b"#*$%&|<>")
_UPPER = _bytes_in(bytes(range(65, 91)))
_DIGITS = _bytes_in(b"0123456789")
_MARKS = _bytes_in(b"!?")
_FIRST_BYTES = np.array([b & 0xC0 != 0x80 for b in range(256)], np.uint8)  # all but UTF-8 continuation bytes


def _per_text(marks: np.ndarray, words: Words) -> np.ndarray:
    return np.add.reduceat(marks, words.text_starts, dtype=np.int64)


def _line_counts(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _distinct(keys: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct keys per text, and whether each key occurs again in its text."""
    own = mix(keys + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    again = np.zeros(len(own), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    first = np.ones(len(own), bool)
    first[1:] = ~same
    return np.bincount(text[order[first]], minlength=n), again


def counts(words: Words) -> dict[str, np.ndarray]:
    """The `COUNTS` of each text of a slice."""
    n = len(words.texts)
    n_words = np.diff(words.first)
    text = np.repeat(np.arange(n), n_words)
    triples = np.flatnonzero(words.whole(3))
    _, again = _distinct(words.grams(3)[triples], text[triples], n) if len(triples) else (None, np.zeros(0, bool))
    covered = np.zeros(len(text), bool)
    for k in range(3):
        covered[triples[again] + k] = True
    lines = [_line_counts(t) for t in words.texts]
    return {
        "n_words": n_words,
        "word_chars": _per_text(_FIRST_BYTES[words.data] * words.in_word, words),
        "n_symbols": _per_text(_SYMBOLS[words.data], words),
        "n_dup_lines": np.array([x[1] for x in lines]),
        "n_repeat_words": np.bincount(text[covered], minlength=n),
        "n_lines": np.array([x[0] for x in lines]),
        "n_upper": _per_text(_UPPER[words.data], words),
        "n_digits": _per_text(_DIGITS[words.data], words),
        "n_marks": _per_text(_MARKS[words.data], words),
        "n_distinct_words": _distinct(words.hashes, text, n)[0] if len(text) else np.zeros(n, np.int64),
    }


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with the long columns of `COUNTS` behind them; columns of those names are replaced.

    Words are runs without ASCII white space; a null text counts as empty. `n_repeat_words` are the
    words in any three-word window that occurs twice or more in the text, `n_dup_lines` the lines
    with a word that equal an earlier line, and `n_symbols` the characters of `#*$%&|<>`.
    """
    kept = docs.drop(*[c for c in COUNTS if c != text_col])
    source, at = with_string(kept, text_col)
    names = [f.name for f in kept.schema] + list(COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, words in slices(batch.column(at)):
                part = batch.slice(begin, len(words.texts))
                found = counts(words)
                columns = [part.column(k) for k in range(len(names) - len(COUNTS))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(found[c].astype(np.int64)) for c in COUNTS], names=names)

    return source.mapInArrow(run, StructType([*kept.schema, *(StructField(c, LongType()) for c in COUNTS)]))
