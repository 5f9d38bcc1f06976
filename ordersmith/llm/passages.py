"""Passages that repeat anywhere in a corpus, found by relative Lempel-Ziv parsing.

Every document is parsed against the reference stretches of the whole corpus. An index
over short anchors says which stretches can match at all:

* A window is `window` consecutive words of one document. Its anchor is the smallest hash of
  `ANCHOR_WORDS` consecutive words in it, so equal windows have equal anchors.
* Consecutive windows with one anchor form a stretch, about a fifteenth of the words in
  number. A stretch is indexed only if its anchor occurs again.
* Parsing takes the longest factor first: a stretch that equals an indexed one is a duplicate
  as a whole. Where that fails, a factor ends or begins inside the stretch, and its windows
  are looked up one by one.

The result is exact: a word is marked if and only if some window over it occurs elsewhere. Windows
are equal if their anchors and their 64-bit hashes are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.words import Words, combine, slices
from ordersmith.session import checkpoint_root

ANCHOR_WORDS = 12
STRETCH_WINDOWS = 32
FILTER_BITS = 25
#: Where in an anchor its places in the filter stand. As anchors are minima, their highest bits are mostly 0.
FILTER_SHIFTS = (0, FILTER_BITS)

_STRETCH = "doc long, text_hash long, start int, anchor long, stretch long, windows array<long>, again boolean"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of `width` consecutive values, for every start."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def _window_hashes(words: Words, window: int) -> np.ndarray:
    """64-bit hash of each window, from the hashes of shorter runs that tile it."""
    offsets = [*range(0, window - ANCHOR_WORDS, ANCHOR_WORDS), window - ANCHOR_WORDS]
    return combine(words.grams(ANCHOR_WORDS), offsets)


def _stretches(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """(first window, number of windows, anchor) of each stretch, and all window hashes."""
    inside = words.whole(window)
    if not len(inside) or not inside.any():
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    anchors = _sliding_min(words.grams(ANCHOR_WORDS), window - ANCHOR_WORDS + 1)
    text = np.repeat(np.arange(len(words.texts)), np.diff(words.first))[: len(anchors)]
    at = np.flatnonzero(inside)
    new = np.ones(len(at), bool)
    new[1:] = (anchors[at[1:]] != anchors[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    run = np.flatnonzero(new)
    place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
    first = np.flatnonzero(place % STRETCH_WINDOWS == 0)
    return at[first], np.diff(np.append(first, len(at))), anchors[at[first]], _window_hashes(words, window)


def _stretch_rows(rows: DataFrame, window: int, repeated: np.ndarray | None) -> DataFrame:
    """Stretches of the documents; with `repeated`, only those whose anchor it lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, text_hash = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for begin, words in slices(batch.column(2)):
                start, count, anchor, hashes = _stretches(words, window)
                if not len(start):
                    continue
                stretch = np.add.reduceat(hashes[_runs(start, count)] * _places(count), np.cumsum(count) - count)
                ordered = np.sort(hashes)
                twice = ordered[1:][ordered[1:] == ordered[:-1]]
                again = np.logical_or.reduceat(np.isin(hashes[_runs(start, count)], twice), np.cumsum(count) - count)
                if repeated is not None:
                    keep = _lets_through(repeated, anchor)
                    start, count, anchor, stretch, again = (x[keep] for x in (start, count, anchor, stretch, again))
                text = np.searchsorted(words.first, start, "right") - 1
                if repeated is None:
                    ends, values = np.zeros(len(start) + 1, np.int32), np.empty(0, np.int64)
                else:
                    ends = np.append(0, np.cumsum(count)).astype(np.int32)
                    values = hashes[_runs(start, count)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc[begin + text]),
                        pa.array(text_hash[begin + text]),
                        pa.array((start - words.first[text]).astype(np.int32)),
                        pa.array(anchor.view(np.int64)),
                        pa.array(stretch.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                        pa.array(again),
                    ],
                    names=["doc", "text_hash", "start", "anchor", "stretch", "windows", "again"],
                )

    return rows.mapInArrow(run, _STRETCH)


def _packed_texts(rows: DataFrame, window: int, repeated: np.ndarray) -> DataFrame:
    """Texts packed for the shuffle, and whether one has a stretch that may repeat; others need no shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            for begin, words in slices(batch.column(3)):
                start, _, anchor, _ = _stretches(words, window)
                may_repeat = np.zeros(len(words.texts), bool)
                may_repeat[np.searchsorted(words.first, start[_lets_through(repeated, anchor)], "right") - 1] = True
                packed = pa.array([pack(t) for t in words.texts], pa.binary())
                own = batch.slice(begin, len(words.texts)).columns[:3]
                yield pa.RecordBatch.from_arrays(
                    [*own, packed, pa.array(may_repeat)], names=["id", "doc", "text_hash", "packed", "may_repeat"]
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, doc long, text_hash long, packed binary, may_repeat boolean")


def _lets_through(repeated: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    out = np.ones(len(anchor), bool)
    for shift in FILTER_SHIFTS:
        slot = (anchor >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
        out &= (repeated[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return out


def _runs(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for `count` places, one run after the other."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)


def _places(count: np.ndarray) -> np.ndarray:
    """A different odd multiplier for each place in a run."""
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16) + np.uint64(0xD6E8FEB86659FD93)


def _repeated_anchors(stretches: DataFrame) -> np.ndarray:
    """Bloom filter of fixed size (4 MB) that lets every repeated anchor through, and few others.

    It only saves shuffling stretches that cannot match. If it fills up, more of them pass,
    and the exact counts that follow drop them.
    """
    slots = [F.shiftrightunsigned("anchor", shift).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for shift in FILTER_SHIFTS]
    found = (
        stretches.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.max("again").alias("again"))
        .where("n > 1 OR again")
        .select(F.explode(F.array(*slots)).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _duplicate_masks(stretches: DataFrame) -> DataFrame:
    """(anchor, stretch, mask): bit i is set if window i of the stretch occurs elsewhere."""
    distinct = stretches.groupBy("anchor", "stretch", "windows").agg(F.count("*").alias("n"))
    windows = distinct.select("anchor", "stretch", "n", F.posexplode("windows").alias("place", "hash"))
    repeated = windows.groupBy("anchor", "hash").agg(F.sum("n").alias("total")).where("total > 1").select("anchor", "hash")
    bit = F.expr("shiftleft(1L, place)")
    partly = (
        windows.where("n = 1")
        .select("anchor", "stretch", "place", "hash")
        .join(repeated, ["anchor", "hash"])
        .groupBy("anchor", "stretch")
        .agg(F.bit_or(bit).alias("mask"))
    )
    whole = distinct.where("n > 1").select("anchor", "stretch", F.expr("shiftleft(1L, size(windows)) - 1").alias("mask"))
    return whole.union(partly)


def repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, packed, spans) for every row: the text, compressed by zstd, and its duplicate words. Spans are
    the duplicate windows, as (start, mask) pairs.

    Bit i of a mask says that the window from word start + i on occurs elsewhere in the corpus,
    the same document included. Words are runs without ASCII white space, compared unchanged. A
    null text has no words. Rows with equal ids are told apart by their texts, and equal rows
    count as copies of each other. Documents shorter than a window have no spans.
    """
    if window < ANCHOR_WORDS + 1:
        raise ValueError(f"a window has at least {ANCHOR_WORDS + 1} words")
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.xxhash64(F.col(id_col)).alias("doc"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
    )
    source = rows.select("doc", "text_hash", "text")
    repeated = _repeated_anchors(_stretch_rows(source, window, None).select("anchor", "again"))
    stretches = _stretch_rows(source, window, repeated).checkpoint()
    spans = (
        stretches.select("doc", "text_hash", "start", "anchor", "stretch")
        .join(_duplicate_masks(stretches.select("anchor", "stretch", "windows")), ["anchor", "stretch"])
        .groupBy("doc", "text_hash")
        .agg(F.collect_set(F.struct("start", "mask")).alias("spans"))
    )
    packed = _packed_texts(rows.select("id", "doc", "text_hash", "text"), window, repeated)
    marked = packed.where("may_repeat").join(spans, ["doc", "text_hash"], "left").select("id", "packed", "spans")
    return marked.union(packed.where("NOT may_repeat").select("id", "packed", F.lit(None).cast(spans.schema["spans"].dataType)))


def without_passages(found: DataFrame, window: int = 35) -> DataFrame:
    """(id, n_words, n_removed, kept, kept_sha256): the texts without the words of repeated windows.

    `found` comes from `repeated_passages` with the same window. Kept words are joined by one space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out: list[tuple] = []
            size = begin = 0
            for i, (packed, spans) in enumerate(zip(batch.column(1), batch.column(2))):
                words = unpack(packed.as_py()).split()
                kept = words
                if spans.is_valid:
                    gone = np.zeros(len(words) + 1, np.int64)
                    for span in spans.as_py():
                        first = span["start"] + np.flatnonzero([span["mask"] >> k & 1 for k in range(STRETCH_WINDOWS)])
                        first = first[first + window <= len(words)]
                        np.add.at(gone, first, 1)
                        np.add.at(gone, first + window, -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
                joined = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), joined.decode(), hashlib.sha256(joined).hexdigest()))
                size += len(joined)
                if size > 1 << 24:
                    yield _kept_batch(batch.column(0).slice(begin, len(out)), out)
                    out, size, begin = [], 0, i + 1
            if out:
                yield _kept_batch(batch.column(0).slice(begin, len(out)), out)

    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept string, kept_sha256 string")


def _kept_batch(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(x, k) for x, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
    return pa.RecordBatch.from_arrays([ids, *columns], names=["id", "n_words", "n_removed", "kept", "kept_sha256"])
