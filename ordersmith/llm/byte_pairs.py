"""Byte-level BPE of whole texts, with long texts spread over many tasks.

A text is first cut into pre-tokens (words with the space before them, numbers, runs of
marks, white space) and each of these is merged into ids by the ranks of the vocabulary. The
cuts depend only on what follows a cut, so two scans of a text that once cut at the same
place cut alike from there on. A long text is therefore scanned in overlapping chunks, each in
its own task: where a chunk's cuts meet those of the chunk before it, the text may be divided,
and the divided parts are encoded apart.

Decoding joins the bytes that the ids stand for, so it returns every text byte for byte.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: How the public 50k vocabularies cut a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text is scanned in chunks of this many characters, which share the next ones with their successor.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
#: A cut this near to a chunk's end might lie elsewhere if the text went on.
UNSURE_CHARS = 2
#: Ids are handed back after about this many characters.
SLICE_CHARS = 1 << 21
CACHED_PIECES = 1 << 19
TOKENS = "tokens"


@lru_cache(maxsize=1)
def _classed_otherwise() -> tuple[frozenset[str], str]:
    """Characters that `regex` counts as letters, digits or space and the tokenizer's own engine does not, or the
    other way round, and a stand-in that neither counts as one.

    The two follow different Unicode versions, so these are characters that came with the later one.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    found: set[str] = set()
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        own = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        found.update(set(bytes(own.encode_ordinary(every)).decode()) ^ set(regex.findall(kind, every)))
    return frozenset(found), "☃"


class Vocabulary(dict):
    """Ids of pre-tokens and spaced words as little-endian bytes, worked out when one is first seen."""

    def __init__(self, ranks_file: bytes, pattern: str):
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {rank: piece for piece, rank in ranks.items()}
        self.pattern = regex.compile(pattern)

    @classmethod
    @lru_cache(maxsize=2)
    def load(cls, ranks_file: bytes, pattern: str) -> Vocabulary:
        """Built once for all tasks that a worker process runs."""
        return cls(ranks_file, pattern)

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(piece)).tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def pieces(self, text: str) -> list[str]:
        """The pre-tokens of a text."""
        if text.isascii():
            return self.pattern.findall(text)
        odd, plain = _classed_otherwise()
        if odd.isdisjoint(text):
            return self.pattern.findall(text)
        same = "".join([plain if c in odd else c for c in text])
        return [text[m.start() : m.end()] for m in self.pattern.finditer(same)]

    def encode(self, text: str) -> bytes:
        """Ids of a text. A single space always begins a pre-token, so words are looked up one by one."""
        if "  " in text or not text:
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        first, *others = text.split(" ")
        return (self[first] if first else b"") + b"".join([self[" " + word] for word in others])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def cuts(self, chunk: str) -> list[int]:
        """Places in a chunk behind its pre-tokens where a text may be divided.

        White space before a cut could be divided otherwise if the text ended there, so no such cut counts.
        """
        ends = np.cumsum([0, *map(len, self.pieces(chunk))])[1:].tolist()
        return [e for e in ends if e <= len(chunk) - UNSURE_CHARS and not chunk[e - 1].isspace()]


def _ids_column(texts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(t) // 4 for t in texts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(texts), "<i4")))


def _encoded(rows: DataFrame, text_col: str, ranks_file: bytes, pattern: str) -> DataFrame:
    """The rows with the ids of their texts behind them; each text is encoded in one piece."""
    at = rows.columns.index(text_col)
    names = [*rows.columns, TOKENS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.load(ranks_file, pattern)
        for batch in batches:
            found: list[bytes] = []
            begin = size = 0
            for i, value in enumerate(batch.column(at)):
                text = value.as_py() or ""
                found.append(vocabulary.encode(text))
                size += len(text)
                if size >= SLICE_CHARS or i + 1 == len(batch):
                    part = batch.slice(begin, i + 1 - begin)
                    yield pa.RecordBatch.from_arrays([*part.columns, _ids_column(found)], names=names)
                    found, begin, size = [], i + 1, 0

    return rows.mapInArrow(run, StructType([*rows.schema, StructField(TOKENS, ArrayType(IntegerType()))]))


def _meeting_cuts(texts: DataFrame, ranks_file: bytes, pattern: str, chunk_chars: int, overlap: int) -> DataFrame:
    """(text_key, cuts): the places at which each text may be divided, found by scanning its chunks in parallel."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                for number, begin in enumerate(range(0, len(text), chunk_chars)):
                    chunk = text[begin : begin + chunk_chars + overlap]
                    yield pa.RecordBatch.from_pydict({"text_key": [key.as_py()], "number": pa.array([number], pa.int32()), "chunk": [chunk]})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.load(ranks_file, pattern)
        for batch in batches:
            keys, borders, places = [], [], []
            for key, number, chunk in zip(*(c.to_pylist() for c in batch.columns)):
                cuts = vocabulary.cuts(chunk)
                # A chunk's first characters are the last ones of the chunk before it.
                for border, begin in ((number, 0), (number + 1, chunk_chars)):
                    keys.append(key)
                    borders.append(border)
                    places.append([border * chunk_chars + c - begin for c in cuts if begin < c <= begin + overlap])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(borders, pa.int32()), pa.array(places, pa.list_(pa.int64()))],
                names=["text_key", "border", "places"],
            )

    dealt = texts.select("text_key", "text").mapInArrow(chunks, "text_key string, number int, chunk string").repartition("text_key", "number")
    seen = dealt.mapInArrow(scan, "text_key string, border int, places array<long>")
    both = seen.groupBy("text_key", "border").agg(F.collect_list("places").alias("p")).where(F.size("p") == 2)
    met = both.select("text_key", F.array_min(F.array_intersect(F.col("p")[0], F.col("p")[1])).alias("cut"))
    return met.where("cut IS NOT NULL").groupBy("text_key").agg(F.sort_array(F.collect_list("cut")).alias("cuts"))


def _encoded_in_parts(rows: DataFrame, text_col: str, ranks_file: bytes, pattern: str, chunk_chars: int, overlap: int) -> DataFrame:
    """As `_encoded`, for long texts: equal ones are encoded once, and each one's parts in several tasks."""
    keyed = rows.withColumn("__text_key", F.sha2(F.col(text_col), 256))
    texts = keyed.select(F.col("__text_key").alias("text_key"), F.col(text_col).alias("text")).dropDuplicates(["text_key"])
    cuts = _meeting_cuts(texts, ranks_file, pattern, chunk_chars, overlap)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, at in zip(*batch.columns):
                text, places = text.as_py(), at.as_py() or []
                for a, b in zip([0, *places], [*places, len(text)]):
                    yield pa.RecordBatch.from_pydict({"text_key": [key.as_py()], "begin": pa.array([a], pa.int64()), "part": [text[a:b]]})

    parts = texts.join(cuts, "text_key", "left").select("text_key", "text", "cuts").mapInArrow(divide, "text_key string, begin long, part string")
    done = _encoded(parts.repartition("text_key", "begin"), "part", ranks_file, pattern).select("text_key", F.struct("begin", TOKENS).alias("part"))
    joined = done.groupBy("text_key").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    ids = joined.select(F.col("text_key").alias("__text_key"), F.flatten(F.col(f"parts.{TOKENS}")).alias(TOKENS))
    return keyed.join(ids, "__text_key").select(*rows.columns, TOKENS)


def encode_documents(
    docs: DataFrame,
    ranks_file: bytes,
    pattern: str = PATTERN,
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """The rows with `tokens`, the ids of their texts, behind them; a column of that name is replaced.

    `ranks_file` is the content of a .tiktoken file, and the ids are those that the library of that name gives
    without special tokens. In `pattern`, a space may only begin a pre-token or be one with other white space. A null or empty text has no ids. Equal rows are encoded alike, each for itself.
    """
    kept = docs.drop(TOKENS)
    is_long = F.coalesce(F.char_length(F.col(text_col)) > chunk_chars, F.lit(False))
    short = _encoded(kept.where(~is_long), text_col, ranks_file, pattern)
    return short.unionByName(_encoded_in_parts(kept.where(is_long), text_col, ranks_file, pattern, chunk_chars, overlap))


def decode_documents(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """The rows with `decoded`, the bytes that their `tokens` stand for, and `ids_sha256`, the digest of the ids as
    little-endian 32-bit integers, behind them; null tokens give nulls. Columns of those names are replaced."""
    kept = encoded.drop("decoded", "ids_sha256")
    at = kept.columns.index(TOKENS)
    names = [*kept.columns, "decoded", "ids_sha256"]
    schema = StructType([*kept.schema, StructField("decoded", BinaryType())]).add("ids_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.load(ranks_file, PATTERN)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                ids = [x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in part.column(at)]
                decoded = pa.array([None if x is None else vocabulary.decode(x) for x in ids], pa.binary())
                digests = [None if x is None else hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, decoded, pa.array(digests, pa.string())], names=names)

    return kept.mapInArrow(run, schema)
