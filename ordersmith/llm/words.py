"""Words of whole texts as 64-bit hashes, computed column-wise inside Arrow tasks.

A word is a run of bytes other than ASCII white space, taken unchanged. Texts are
handled in slices of about `SLICE_BYTES`, so a task holds little more than one Arrow
batch; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SLICE_BYTES = 1 << 20
LONG_WORD = 64

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_MULTIPLIERS = np.random.default_rng(20240229).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a slice of texts; text i has words first[i] to first[i + 1]."""

    texts: list[bytes]
    data: np.ndarray  # the texts' bytes, each text followed by a line feed
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    in_word: np.ndarray
    _hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = self._hash()
        return self._hashes

    def _hash(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data),), dtype="<u8", buffer=padded, strides=(1,))
        length = self.ends - self.starts
        out = mix((eight[self.starts] & _LOW_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * _MULTIPLIERS[0])
        rest = np.flatnonzero((length > 8) & (length <= LONG_WORD))
        at = 8
        while len(rest):
            part = eight[self.starts[rest] + at] & _LOW_BYTES[np.minimum(length[rest] - at, 8)]
            out[rest] = mix(out[rest] * _MULTIPLIERS[1] + part)
            at += 8
            rest = rest[length[rest] > at]
        for i in np.flatnonzero(length > LONG_WORD):
            out[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes())
        return out

    def grams(self, size: int) -> np.ndarray:
        """Hash of the `size` words from each word on; those that cross into the next text are meaningless."""
        return combine(self.hashes, range(size))

    def whole(self, size: int) -> np.ndarray:
        """Whether `size` words of the same text stand from each word on."""
        ends = np.repeat(self.first[1:], np.diff(self.first))
        return (np.arange(len(ends)) + size <= ends)[: max(0, len(ends) - size + 1)]


def combine(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Order-dependent hash of the values at these offsets (ascending) from every place on."""
    n = len(values) - offsets[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k, offset in enumerate(offsets):
        out += values[offset : offset + n] * _MULTIPLIERS[k]
    return mix(out)


def of_texts(texts: list[bytes]) -> Words:
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    text_starts = np.concatenate([[0], np.cumsum(lengths)])[:-1].astype(np.int64)
    in_word = ~_SPACE[data]
    change = np.diff(in_word.view(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    first = np.concatenate([np.searchsorted(starts, text_starts), [len(starts)]])
    return Words(texts, data, text_starts, starts, ends, first, in_word)


def with_string(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows and the place of the column as a string; only one of another type is added once more, at the end.

    Rows on their way to Python should carry each text once, as every task holds a whole batch of them.
    """
    if isinstance(rows.schema[column].dataType, StringType):
        return rows, rows.columns.index(column)
    return rows.withColumn("__text", F.col(column).cast("string")), len(rows.columns)


def slices(column: pa.Array, prepare: Callable[[bytes], bytes] | None = None) -> Iterator[tuple[int, Words]]:
    """(index of the first text, words) for consecutive slices of a string column; null is the empty text.

    `prepare` rewrites each text before it is cut into words.
    """
    texts: list[bytes] = []
    begin = size = 0
    for i in range(len(column)):
        value = column[i].as_buffer() if column[i].is_valid else None
        text = value.to_pybytes() if value is not None else b""
        if texts and size + len(text) > SLICE_BYTES:
            yield begin, of_texts(texts)
            texts, begin, size = [], i, 0
        texts.append(prepare(text) if prepare else text)
        size += len(text) + 1
    if texts:
        yield begin, of_texts(texts)
