"""SimHash fingerprints, links between near ones, and the groups that the links form.

Links are found with a hierarchical index. Fingerprints at most r bits apart agree in at
least b - r of b bit blocks, so every fingerprint is filed under each choice of b - r
blocks. Within such a group the fingerprints are sorted by Gray rank, which puts those
with equal leading bits side by side: each run of them is an upper node that stands for
the shared bits. Two nodes are compared once for all their members, and a pair of nodes is
dropped as soon as the differences add up to more than r bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.components import connected_components
from ordersmith.session import checkpoint_root

LEVELS = (8, 16, 24, 32, 48, 64)
PAIRS_AT_ONCE = 1 << 20


def simhash(texts: list[bytes], shingle: int) -> np.ndarray:
    """Fingerprint of each text with A-Z lower-cased: the majority bit over its shingles' XXH64 (seed 42).

    Shingles are `shingle` consecutive words joined by a space, repeats included. A text
    with fewer words has one shingle of all of them, and one without words fingerprint 0.
    """
    digest = xxhash.xxh64_intdigest
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths).tolist()
        spans = zip(starts, ends[shingle - 1 :].tolist()) if len(words) > shingle else [(0, len(joined))]
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        major = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
        out[i] = np.packbits(major, bitorder="little").view("<u8")[0]
    return out


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, fingerprint) for every row; A-Z are lower-cased, a null text counts as empty.

    The fingerprint is a signed long with the 64 bits.
    """
    rows_of = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = simhash([(value.as_py() or "").encode() for value in batch.column(1)], shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"]
            )

    kind = rows_of.schema["id"].dataType.simpleString()
    return rows_of.mapInArrow(run, f"id {kind}, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(group: np.ndarray, codes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of equal group whose codes differ in 1 to `radius` bits, in bounded portions.

    Input is sorted by group and, within one, by Gray rank.
    """
    n = len(codes)
    new_group = np.diff(group, prepend=group[:1] - 1) != 0
    levels = [np.append(np.flatnonzero(new_group), n)]
    for bits in LEVELS:
        shared = codes >> np.uint64(64 - bits)
        levels.append(np.append(np.flatnonzero(new_group | (np.diff(shared, prepend=shared[:1]) != 0)), n))
    firsts = [np.searchsorted(below, level) for level, below in zip(levels, levels[1:])]
    roots = np.arange(len(levels[0]) - 1)
    roots = roots[np.diff(levels[0]) > 1]
    todo = [(0, roots, roots)]
    while todo:
        level, left, right = todo.pop()
        if level == len(LEVELS):
            other = left != right
            yield levels[level][left[other]], levels[level][right[other]]
            continue
        first = firsts[level]
        width = first[right + 1] - first[right]
        sizes = (first[left + 1] - first[left]) * width
        total = np.cumsum(sizes)
        if len(left) > 1 and total[-1] > PAIRS_AT_ONCE:
            half = min(max(1, int(np.searchsorted(total, total[-1] // 2))), len(left) - 1)
            todo += [(level, left[half:], right[half:]), (level, left[:half], right[:half])]
            continue
        parent = np.repeat(np.arange(len(left)), sizes)
        within = np.arange(len(parent)) - np.repeat(total - sizes, sizes)
        a = first[left[parent]] + within // width[parent]
        b = first[right[parent]] + within % width[parent]
        begin = levels[level + 1]
        differing = (codes[begin[a]] ^ codes[begin[b]]) >> np.uint64(64 - LEVELS[level])
        keep = (a <= b) & (np.bitwise_count(differing) <= radius)
        if keep.any():
            todo.append((level + 1, a[keep], b[keep]))


def forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest index that each of n items is linked to, directly or through others."""
    label = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = label[a], label[b]
            differ = x != y
            if not differ.any():
                break
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label


def near_links(codes: DataFrame, radius: int = 3, blocks: int = 5, group_limit: int = 4096) -> DataFrame:
    """Links (a, b) that connect every two of the distinct rows (node, code) within `radius` bits.

    Each task returns a spanning forest of the links that it finds, not all of them. Groups
    of over `group_limit` rows are dealt out as pairs of parts, so that several tasks share them.
    """
    width = -(-64 // blocks)
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << min(width, 64 - k * width)) - 1) << (k * width) for k in chosen)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    filed = codes.select(
        "node", "code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shared")
    )
    large = (
        filed.groupBy("choice", "shared")
        .count()
        .where(F.col("count") > group_limit)
        .select("choice", "shared", F.ceil(F.col("count") / group_limit).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    dealt = (
        filed.join(large, ["choice", "shared"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "node",
            "code",
            F.xxhash64("choice", "shared", F.least("part", "other"), F.greatest("part", "other")).alias("group"),
        )
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            node, code, group = (rows.column(k).to_numpy() for k in range(3))
            code = code.view(np.uint64)
            order = np.lexsort((gray_rank(code), group))
            node, code, group = node[order], code[order], group[order]
            root = forest(len(code), near_pairs(group, code, radius))
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(node[root[linked]]), pa.array(node[linked])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            # Groups are whole and in order: all but the last one of a batch are complete.
            last = batch.column(2)[-1].as_py()
            rows = pa.Table.from_batches(held)
            cut = int(np.searchsorted(rows.column(2).to_numpy(), last))
            if cut:
                yield links(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long")


def near_groups(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(fingerprint, component_id) for the distinct fingerprints of rows (id, fingerprint).

    component_id is the smallest id that can be reached over links of at most `radius` bits,
    its own included. Rows without an id do not name a component.
    """
    spark = prints.sparkSession
    checkpoint_root(spark)
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).checkpoint()
    links = near_links(nodes.where("node IS NOT NULL").select("node", F.col("fingerprint").alias("code")), radius)
    groups = connected_components(spark, links)
    return nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))


def one_of_each_group(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Of rows that share that id, the first in the order of their texts' hashes stays. Rows with equal
    ids are told apart by their texts, and only one of them goes if only its text is a copy. Rows
    without an id all stay.
    """
    checkpoint_root(docs.sparkSession)
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    keyed = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    prints = with_fingerprints(keyed, shingle, "text", "row").select("id.*", "fingerprint").where("id IS NOT NULL").checkpoint()
    # Groups are named by a fingerprint, as an id may stand in several of them.
    groups = near_groups(prints.select(F.col("fingerprint").alias("id"), "fingerprint"), radius)
    first = prints.groupBy("fingerprint").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    stay = first.join(groups, "fingerprint").groupBy("component_id").agg(F.min("first").alias("first")).select("first.*")
    rows = prints.groupBy("id", "text_hash").count().checkpoint()
    own = [F.col(id_col), F.xxhash64(text_col)]

    def among(keys: DataFrame) -> Column:
        return (own[0] == keys["id"]) & (own[1] == keys["text_hash"])

    copies = rows.join(stay, ["id", "text_hash"], "left_anti").select("id", "text_hash")
    repeated = rows.where("count > 1").select("id", "text_hash")
    left = docs.join(copies, among(copies), "left_anti")
    if repeated.isEmpty():
        return left
    order = Window.partitionBy(*own).orderBy(*[F.col(c) for c in docs.columns if c != id_col])
    again = left.join(repeated, among(repeated), "left_semi").withColumn("__place", F.row_number().over(order))
    return left.join(repeated, among(repeated), "left_anti").union(again.where("__place = 1").drop("__place"))
