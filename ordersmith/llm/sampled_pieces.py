"""Sampled SentencePiece segmentations that can be repeated, and their lossless decoding.

A text's pieces are drawn from the distribution over all its segmentations, in which one has a
weight of exp(alpha * sum of its scores). Forward filtering adds up the weights of all ways to
reach each byte of a word, and backward sampling then walks from the word's end to its start.
The random numbers come from the row's key and the word's place, so a row is always cut the
same way, on any partitioning.

No piece runs across a space that follows another character, so the lattice falls apart into
words, each with the spaces before it. Equal words share their lattice, and a slice of texts
is filtered and sampled column-wise, all its words at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ordersmith.llm.words import mix, with_string

SPACE = "▁"
#: Texts of so many bytes are encoded at once; the lattice of their words takes up to about 250 times as much.
SLICE_BYTES = 1 << 19
LEADING_BITS = 18
#: Words in a lattice are at most this long; a longer run without spaces is cut between characters.
LONGEST_WORD = 64
_WORDS = re.compile(rf" {{0,16}}[^ ]{{1,{LONGEST_WORD - 16}}}| {{1,16}}")
_KEY = np.uint64(0x9E3779B97F4A7C15)
_LEADING = np.uint64(64 - LEADING_BITS)


@dataclass
class Level:
    """The pieces of one length in bytes, sorted by their hashes."""

    starts: np.ndarray  # by the leading bits of a hash: whether a piece (1) or the start of a longer piece (2) has them
    first: np.ndarray  # by the leading bits of a hash: the first piece that has these or higher ones
    hashes: np.ndarray  # and the highest number behind them
    ids: np.ndarray
    weights: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and the places of these pieces."""
        at = self.first[hashes >> _LEADING]
        while (behind := self.hashes[at] < hashes).any():
            at = at + behind
        equal = np.flatnonzero(self.hashes[at] == hashes)
        return equal, at[equal]


@dataclass
class Pieces:
    """A vocabulary with byte fallback, ready for look-ups by the bytes of a piece."""

    text: list[bytes]  # what each id stands for in a decoded text
    levels: list[Level]  # of pieces of 1, 2, 3 and more bytes

    @classmethod
    @lru_cache(maxsize=4)
    def from_model(cls, model: bytes, alpha: float) -> Pieces:
        """Scores of BPE pieces are their ranks; a piece of rank r gets the log weight -alpha * log(r + 2).

        Built once for all tasks that a worker process runs.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        text: list[bytes] = []
        best: dict[bytes, tuple[float, int]] = {}
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                # Bytes are only the way out where no other piece fits.
                own, weight = bytes([int(piece[3:5], 16)]), -1000.0
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                own, weight = b"", -np.inf
            else:
                own, weight = piece.replace(SPACE, " ").encode(), -alpha * float(np.log(2 - processor.get_score(i)))
            text.append(own)
            if own and (own not in best or weight > best[own][0]):
                best[own] = (weight, i)
        levels = []
        for length in range(1, max(map(len, best)) + 1):
            own = [piece for piece in best if len(piece) == length]
            hashes = _hashes(own, length)
            order = np.argsort(hashes)
            starts = np.zeros(1 << LEADING_BITS, np.uint8)
            starts[hashes >> _LEADING] = 1
            starts[_hashes([piece[:length] for piece in best if len(piece) > length], length) >> _LEADING] |= 2
            levels.append(
                Level(
                    starts,
                    np.searchsorted(hashes[order] >> _LEADING, np.arange(1 << LEADING_BITS, dtype=np.uint64)).astype(np.int32),
                    np.append(hashes[order], np.uint64(2**64 - 1)),
                    np.array([best[piece][1] for piece in own], np.int32)[order],
                    np.array([best[piece][0] for piece in own], np.float64)[order],
                )
            )
        return cls(text, levels)


def _longer(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of byte strings that are longer by the following byte."""
    out = (hashes + following) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _hashes(pieces: list[bytes], length: int) -> np.ndarray:
    """Hashes of pieces that all have this length."""
    out = np.zeros(len(pieces), np.uint64)
    for column in np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, length).T:
        out = _longer(out, column)
    return out


class Lattice:
    """All segmentations of some distinct words, with the probability of each last piece at each place.

    Words are sorted by length, the longest first, and their bytes stored by place: the first bytes of
    all words, then all second ones, and so on. Node k < number of words is the start of a word, and the
    node behind byte i is the number of words + i. So the nodes of one place lie side by side, as do the
    edges into them, and all words are filtered forward together.
    """

    def __init__(self, words: pa.StringArray, pieces: Pieces):
        n = len(words)
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][: n + 1].astype(np.int64)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        self.first_node = np.empty(n, np.int64)
        self.first_node[order] = np.arange(n)
        # The number of words that have a byte at each place, and where these bytes begin.
        reach = n - np.cumsum(np.bincount(lengths))[:-1]
        begins = np.concatenate([[0], np.cumsum(reach)])
        self.last_node = n + begins[lengths - 1] + self.first_node
        size = int(begins[-1])
        raw, origin = np.frombuffer(words.buffers()[2], np.uint8), offsets[:-1][order]
        data = np.concatenate([raw[origin[:k] + place] for place, k in enumerate(reach.tolist())])
        # The node in front of each byte, and the byte behind it or `size`.
        before = np.arange(size) + np.repeat(np.concatenate([[0], n - reach[:-1]]), reach)
        after = np.full(size, size)
        after[before[reach[0] :] - n] = np.arange(reach[0], size)

        found = []
        source, last, hashes = before, np.arange(size), np.zeros(size, np.uint64)
        for level in pieces.levels:
            hashes = _longer(hashes, data[last])
            starts = level.starts[hashes >> _LEADING]
            at = np.flatnonzero(starts & 1)
            equal, piece = level.find(hashes[at])
            at = at[equal]
            found.append((source[at], last[at], level.ids[piece], level.weights[piece]))
            # Only places where a longer piece may begin go on, if their word does.
            on = np.flatnonzero(starts & 2)
            following = after[last[on]]
            inside = following < size
            on, last = on[inside], following[inside]
            source, hashes = source[on], hashes[on]
            if not len(last):
                break

        # Edges are put in the order of the nodes that they lead to, shorter pieces first.
        into = np.zeros(size, np.int64)
        for _, last, _, _ in found:
            into[last] += 1
        bounds = np.concatenate([[0], np.cumsum(into)])
        self.source, self.piece, weight = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.int32), np.empty(bounds[-1])
        free = bounds[:-1].copy()
        for source, last, piece, weights in found:
            to = free[last]
            free[last] += 1
            self.source[to], self.piece[to], weight[to] = source, piece, weights

        # total[node] is the log weight of all ways from the word's start to the node.
        total = np.full(n + size, -np.inf)
        total[:n] = 0.0
        # An edge's `upto` is the running total of the probabilities of the edges into its node.
        self.upto = np.empty(len(weight))
        for low, high in zip(begins[:-1].tolist(), begins[1:].tolist()):
            a, b = bounds[low], bounds[high]
            ends = low + np.flatnonzero(into[low:high])  # without byte pieces, none ends inside a character
            if not len(ends):
                continue
            group, counts = bounds[ends] - a, into[ends]
            ways = total[self.source[a:b]] + weight[a:b]
            top = np.maximum.reduceat(ways, group)
            share = np.exp(ways - np.repeat(top, counts))
            sums = np.add.reduceat(share, group)
            total[n + ends] = top + np.log(sums)
            share /= np.repeat(sums, counts)
            running = np.cumsum(share)
            self.upto[a:b] = running - np.repeat(running[group] - share[group], counts)
        self.upto[bounds[1:][into > 0] - 1] = 1.0
        self.bounds, self.words = bounds, n

    def sample(self, word: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each occurrence of a word, and how many they are. Keys are random 64-bit numbers."""
        node, active = self.last_node[word], np.arange(len(word))
        sizes = np.zeros(len(word), np.int64)
        steps = []
        while len(active):
            keys = mix(keys + _KEY)
            drawn = (keys >> np.uint64(11)).astype(np.float64) / 2.0**53
            edge = self.bounds[node - self.words]
            open_ = np.flatnonzero(self.upto[edge] <= drawn)
            while len(open_):  # the few edges into each node, one after the other
                edge[open_] += 1
                open_ = open_[self.upto[edge[open_]] <= drawn[open_]]
            sizes[active] += 1
            steps.append((active, self.piece[edge]))
            node = self.source[edge]
            going = np.flatnonzero(node >= self.words)
            node, active, keys = node[going], active[going], keys[going]
        # The walk goes backwards: later steps are earlier pieces.
        free = np.cumsum(sizes)
        out = np.empty(free[-1], np.int32)
        for owner, piece in steps:
            free[owner] -= 1
            out[free[owner]] = piece
        return out, sizes


def _words(text: str) -> list[str]:
    """The text behind one more space, cut into words that begin with their spaces."""
    if not text:
        return []
    if "  " not in text:
        words = text.split(" ")
        if max(map(len, words)) <= LONGEST_WORD - 16 and words[-1]:
            return [" " + w for w in words]
    return _WORDS.findall(" " + text)


def encode(texts: list[str], keys: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    """Sampled ids of each text; a text's key seeds its random numbers."""
    words: list[str] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = _words(text)
        counts[i] = len(own)
        words += own
    if not words:
        return [np.empty(0, np.int32)] * len(texts)
    distinct = pa.array(words, pa.string()).dictionary_encode()
    word = distinct.indices.to_numpy()
    place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    seeds = mix(np.repeat(keys, counts) + place.astype(np.uint64) * _KEY)
    ids, sizes = Lattice(distinct.dictionary, pieces).sample(word, seeds)
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that the ids stand for, without the space that encoding puts in front."""
    return b"".join([pieces.text[i] for i in ids.tolist()]).decode()[1:]


def encode_documents(
    docs: DataFrame, model: bytes, alpha: float = 1.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows with `pieces`, the sampled ids of the text, behind them.

    A row's id and text and the seed fix its segmentation; equal rows are cut alike. The higher
    `alpha`, the more the likely pieces are preferred. A null or empty text has no pieces. An
    existing column `pieces` is replaced.
    """
    kept = docs.drop("pieces")
    source, at = with_string(kept, text_col)
    rows = source.withColumn("__key", F.xxhash64(F.lit(seed), id_col, text_col))
    names = [*kept.columns, "pieces"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces.from_model(model, alpha)
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_pylist()
            keys = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            begin = size = 0
            for i, length in enumerate(lengths):
                size += length
                if size < SLICE_BYTES and i + 1 < len(lengths):
                    continue
                texts = batch.column(at).slice(begin, i + 1 - begin).to_pylist()
                found = encode([t or "" for t in texts], keys[begin : i + 1], pieces)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found), pa.int32()))
                part = batch.slice(begin, i + 1 - begin)
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in range(len(names) - 1)), ids], names=names)
                begin, size = i + 1, 0

    return rows.mapInArrow(run, StructType([*kept.schema, StructField("pieces", ArrayType(IntegerType()))]))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows with `decoded`, the text that their `pieces` stand for, behind them; null pieces give null.

    Only the ids go to Python, not the rest of the rows.
    """

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces.from_model(model, 1.0)
        for column in columns:
            for begin in range(0, len(column), 500):
                part = column.slice(begin, 500)
                yield pa.array([decode(ids.values.to_numpy(), pieces) if ids.is_valid else None for ids in part], pa.string())

    return encoded.drop("decoded").withColumn("decoded", decoded("pieces"))
