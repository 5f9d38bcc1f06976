"""Benchmark passages inside documents, found by SimHash over item-sized windows.

A document can only resemble an item where they share a shingle, so windows as long as the item
are laid over those places, aligned on the shared shingle. Each window's fingerprint is looked
up in a multi-index over the items' fingerprints: the 64 bits are cut into blocks, and a
fingerprint within the radius differs from its match by few enough bits in at least one block.
Every candidate is then verified by the exact similarity of the weighted shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.words import Words, combine, of_texts, slices

BLOCKS = 8
ITEMS_AT_ONCE = 50_000
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: bytes) -> bytes:
    """The text in lower case, with spaces for ASCII punctuation."""
    return text.decode().lower().encode().translate(_WORD_BYTES)


def fingerprint(shingles: np.ndarray, weights: np.ndarray) -> int:
    """Weighted majority of the bits of the shingles' hashes."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    major = weights @ bits > weights.sum() / 2
    return int(np.packbits(major, bitorder="little").view("<u8")[0])


class HammingIndex:
    """Finds every one of its codes that differs from a given one in at most `radius` of 64 bits."""

    def __init__(self, codes: list[int], radius: int):
        self.codes, self.radius = codes, radius
        near = radius // BLOCKS
        flips = [sum(1 << b for b in chosen) for k in range(near + 1) for chosen in combinations(range(8), k)]
        self.tables: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(BLOCKS)]
        for i, code in enumerate(codes):
            for table, block in zip(self.tables, code.to_bytes(8, "little")):
                for flip in flips:
                    table[block ^ flip].append(i)

    def within(self, code: int) -> set[int]:
        candidates: set[int] = set()
        for table, block in zip(self.tables, code.to_bytes(8, "little")):
            candidates.update(table.get(block, ()))
        return {i for i in candidates if (self.codes[i] ^ code).bit_count() <= self.radius}


class Benchmark:
    """Items prepared for scanning documents. A shingle's weight falls with the items that have it."""

    def __init__(self, ids: list, texts: list[bytes], shingle: int, similarity: float, radius: int):
        self.similarity = similarity
        words = of_texts([plain(t) for t in texts])
        lengths = np.diff(words.first)
        self.ids, self.lengths = ids, lengths
        self.sizes = np.minimum(lengths, shingle)
        self.items: list[np.ndarray] = []
        frequency: Counter[int] = Counter()
        for i, size in enumerate(self.sizes):
            own = combine(words.hashes[words.first[i] : words.first[i + 1]], range(size)) if size else np.empty(0, np.uint64)
            self.items.append(own)
            frequency.update(set(own.tolist()))
        self.weight = {k: 1 / (1 + np.log(n)) for k, n in frequency.items()}
        self.codes = [fingerprint(own, self.weights(own)) if len(own) else 0 for own in self.items]
        self.index = HammingIndex(self.codes, radius)
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for i, own in enumerate(self.items):
            for at, value in enumerate(own.tolist()):
                self.places[int(self.sizes[i])][value].append((at, int(lengths[i])))
        self.sorted = {size: np.array(sorted(values), np.uint64) for size, values in self.places.items()}

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        return np.array([self.weight.get(v, 1.0) for v in shingles.tolist()])

    def resemblance(self, item: int, shingles: np.ndarray) -> float:
        """Weighted overlap of two bags of shingles: shared weight over united weight."""
        a, b = Counter(self.items[item].tolist()), Counter(shingles.tolist())
        shared = sum(self.weight.get(k, 1.0) * min(n, b[k]) for k, n in a.items())
        return shared / (sum(self.weight.get(k, 1.0) * n for x in (a, b) for k, n in x.items()) - shared)

    def matches(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word, similarity) of the best window for each text and item."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for size, known in self.sorted.items():
            grams = words.grams(size)
            if not len(grams):
                continue
            slot = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            hits = np.flatnonzero((known[slot] == grams) & words.whole(size))
            windows = set()
            for at in hits.tolist():
                text = int(np.searchsorted(words.first, at, "right")) - 1
                begin, end = int(words.first[text]), int(words.first[text + 1])
                for offset, length in self.places[size][int(grams[at])]:
                    start = max(begin, min(at - offset, end - length))
                    windows.add((text, start, min(length, end - start)))
            for text, start, length in windows:
                own = grams[start : start + length - size + 1]
                for item in self.index.within(fingerprint(own, self.weights(own))):
                    if self.sizes[item] == size and self.lengths[item] >= length:
                        found = self.resemblance(item, own)
                        key = (text, item)
                        if found >= self.similarity and (found, -start) > best.get(key, (0.0, 0)):
                            best[key] = (found, -start)
        for (text, item), (found, start) in sorted(best.items()):
            yield text, item, -start - int(words.first[text]), found


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    shingle: int = 5,
    radius: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, first_word, similarity) for each benchmark item that a document contains.

    Texts are compared by words, without regard to case and ASCII punctuation; first_word
    counts such words from 0. A null text has none. Repeated rows are each found. An item shorter than a shingle
    must occur word for word; items and documents without words match nothing. Items are scanned
    for in portions of `ITEMS_AT_ONCE`, so the memory of a task does not grow with the benchmark.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    portions = -(-items.count() // ITEMS_AT_ONCE)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, "
        "first_word long, similarity double"
    )
    found = None
    for portion in range(portions):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).orderBy("item_id", "text").collect()
        ids, texts = [r["item_id"] for r in own], [r["text"].encode() for r in own]

        def run(batches: Iterator[pa.RecordBatch], ids: list = ids, texts: list[bytes] = texts) -> Iterator[pa.RecordBatch]:
            known = Benchmark(ids, texts, shingle, similarity, radius) if texts else None
            for batch in batches:
                for begin, words in slices(batch.column(1), plain) if known else ():
                    hits = list(known.matches(words))
                    if hits:
                        text, item, start, score = zip(*hits)
                        yield pa.RecordBatch.from_pydict(
                            {
                                "doc_id": batch.column(0).take(pa.array([begin + t for t in text])),
                                "item_id": pa.array([known.ids[i] for i in item]),
                                "first_word": pa.array(start, pa.int64()),
                                "similarity": pa.array(score, pa.float64()),
                            }
                        )

        part = rows.mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def without_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """The documents that no match names; those without an id stay."""
    return docs.join(matches.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
