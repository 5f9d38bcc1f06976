"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every vector is turned into a few one-bit codes: the signs of the vector after a random rotation, then
those of what its first code leaves over, and so on, each stored with the length of the vector along
it. Counting the bits in which two vectors' codes differ gives an estimate of their inner product, and
the Cauchy-Schwarz inequality on what the codes leave over bounds its error. So each pair has an interval
that is certain to hold its score. Only pairs whose interval reaches into the wanted range are scored,
in whole numbers; no pair is lost to the estimate.

Rows and anchors are packed into blocks, and a task compares one block of each at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.session import checkpoint_root

#: One-bit codes per vector; each leaves over about 0.6 of what the one before it did.
CODES = 5
ROWS_IN_BLOCK = 1 << 13
ANCHORS_IN_BLOCK = 1 << 10


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation, which spreads every vector evenly over the bits of its code."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


@dataclass
class Coded:
    """Vectors with their codes; `along` and `codes` have one row per code."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    along: np.ndarray
    length: np.ndarray
    rest: np.ndarray  # length of what all codes leave over

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Coded:
        n, dims = vectors.shape
        left = vectors @ rotation(dims)
        codes, along = [], []
        for _ in range(CODES):
            bits = left > 0
            padded = np.zeros((n, -(-dims // 64) * 64), bool)
            padded[:, :dims] = bits
            codes.append(np.packbits(padded, axis=1).view(np.uint64))
            along.append(np.abs(left).sum(axis=1) / np.sqrt(dims))
            left = left - np.where(bits, 1, -1) * (along[-1] / np.sqrt(dims))[:, None]
        return cls(ids, labels, vectors, np.array(codes), np.array(along), np.linalg.norm(vectors, axis=1), np.linalg.norm(left, axis=1))

    def interval(self, other: Coded, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products of all vectors with the k-th of `other`."""
        dims = self.vectors.shape[1]
        estimate = np.zeros(len(self.ids))
        for code, along in zip(self.codes, self.along):
            share = np.zeros(len(self.ids))
            for own, weight in zip(other.codes[:, k], other.along[:, k]):
                differing = np.bitwise_count(code ^ own).sum(axis=1, dtype=np.int32)
                share += weight * (1 - 2 / dims * differing)
            estimate += along * share
        error = (other.length[k] + other.rest[k]) * self.rest + other.rest[k] * self.length
        error += 1e-9 * other.length[k] * self.length + 1e-6  # rounding
        return estimate - error, estimate + error

    def scores(self, at: np.ndarray, other: Coded, k: int) -> np.ndarray:
        """Inner products in whole numbers; exact while they are below 2 ** 53."""
        return (self.vectors[at] @ other.vectors[k]).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def _at_least(low: np.ndarray, n: int) -> float:
    """A score that n rows are certain to reach."""
    return np.partition(low, len(low) - n)[len(low) - n] if len(low) >= n else -np.inf


def positives_in(rows: Coded, anchors: Coded, k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the n best rows with the label of the k-th anchor, itself left out."""
    low, high = rows.interval(anchors, k)
    others = (rows.labels == anchors.labels[k]) & (rows.ids != anchors.ids[k])
    at = np.flatnonzero(others & (high >= _at_least(low[others], n)))
    scores = rows.scores(at, anchors, k)
    best = _best(scores, rows.ids[at], n)
    return at[best], scores[best]


def negatives_in(rows: Coded, anchors: Coded, k: int, positive: np.ndarray, n: int, share: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each positive score, places and scores of the n best rows of other labels within the shares of it."""
    low, high = rows.interval(anchors, k)
    others = rows.labels != anchors.labels[k]
    wanted = np.zeros(len(others), bool)
    for p in positive.tolist():
        least, most = share[0] * p / 100, share[1] * p / 100
        surely = others & (low >= least) & (high <= most)
        wanted |= others & (high >= max(least, _at_least(low[surely], n))) & (low <= most)
    at = np.flatnonzero(wanted)
    scores = rows.scores(at, anchors, k)
    for p in positive.tolist():
        fits = np.flatnonzero((share[0] * p <= 100 * scores) & (100 * scores <= share[1] * p))
        best = fits[_best(scores[fits], rows.ids[at[fits]], n)]
        yield at[best], scores[best]


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part, with the components scaled and rounded down.

    Rows with a null id, label, vector or component, or one that is not finite, take no part. Of
    several rows with one id, the first by label and vector does.
    """
    sound = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound)
    row = F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"))
    return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def _packed(rows: DataFrame, blocks: DataFrame, dims: int) -> DataFrame:
    """Rows (of, id, label, vector, perhaps scores) as blocks, one row each, made within equal `of`.

    `blocks` (of, blocks) tells how many blocks there are; a row's block is drawn from its id. Vectors
    shorter than `dims` are filled up with zeros. Scores are pairs of an id and its score.
    """
    dealt = rows.join(blocks, "of").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        vectors = np.zeros((len(table), dims))
        for k, vector in enumerate(table["vector"].to_pylist()):
            vectors[k, : len(vector)] = vector
        of, block = (value.as_py() for value in key)
        scores = table["scores"].to_pylist() if "scores" in table.column_names else None
        ids, labels = table["id"].to_numpy().tobytes(), table["label"].to_numpy().tobytes()
        row = {"of": of, "block": block, "ids": ids, "labels": labels, "vectors": vectors.tobytes(), "scores": scores}
        return pa.Table.from_pylist([row], schema)

    scores = pa.list_(pa.list_(pa.struct({"id": pa.int64(), "score": pa.int64()})))
    kinds = {"of": pa.int64(), "block": pa.int32(), "ids": pa.binary(), "labels": pa.binary(), "vectors": pa.binary(), "scores": scores}
    schema = pa.schema(kinds)
    return dealt.groupBy("of", "block").applyInArrow(
        pack, "of long, block int, ids binary, labels binary, vectors binary, scores array<array<struct<id long, score long>>>"
    )


def _block_counts(rows: DataFrame, size: int) -> DataFrame:
    return rows.groupBy("of").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))


def _compared(anchors: DataFrame, rows: DataFrame, dims: int, compare: Callable, schema: str) -> DataFrame:
    """What `compare` finds for each block of anchors and each block of rows with the same `of`."""
    row_blocks = _block_counts(rows, ROWS_IN_BLOCK)
    asked = _packed(anchors, _block_counts(anchors, ANCHORS_IN_BLOCK), dims).drop("block").join(row_blocks, "of")
    sent = asked.select("of", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.struct("ids", "labels", "vectors", "scores").alias("anchors"))
    kept = _packed(rows, row_blocks, dims).select("of", "block", F.struct("ids", "labels", "vectors").alias("rows"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Few bytes but much work: a fixed number of partitions keeps Spark from merging them into one task.
    pairs = kept.repartition(tasks, "of", "block").join(sent.repartition(tasks, "of", "block"), ["of", "block"])

    def coded(block: dict) -> Coded:
        ids, labels = (np.frombuffer(block[name], np.int64) for name in ("ids", "labels"))
        return Coded.of(ids, labels, np.frombuffer(block["vectors"]).reshape(len(ids), dims))

    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, other in zip(batch.column("rows"), batch.column("anchors")):
                other = other.as_py()
                found = list(compare(coded(own.as_py()), coded(other), other["scores"]))
                columns = zip(*found) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if found else [], pa.int64()) for c in columns], names=names)

    return pairs.select("rows", "anchors").mapInArrow(run, schema)


def _first(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The n rows of highest score per key with their `rank`; ties by id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(
    vectors: DataFrame,
    anchors: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of all anchors.

    Scores are inner products of the vectors, whose components are scaled and rounded down. `anchors` is
    a condition on `id` that tells the anchors. An anchor's positives are the best other rows with its
    label; for each of them follow the best rows of other labels that score within `share` per cent
    of it. Ties go to the smaller id. An anchor without positives, or a positive without such rows, gives
    none. See `usable` for the rows that take part; vectors of unequal length count as filled up with zeros.
    """
    checkpoint_root(vectors.sparkSession)
    rows = usable(vectors, id_col, vector_col, label_col, scale).checkpoint()
    dims = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)

    def positive_rows(own: Coded, asked: Coded, _: None) -> Iterator[tuple]:
        for k in range(len(asked.ids)):
            at, scores = positives_in(own, asked, k, positives)
            yield np.full(len(at), asked.ids[k]), own.ids[at], scores

    def negative_rows(own: Coded, asked: Coded, known: list) -> Iterator[tuple]:
        for k, pairs in enumerate(known):
            scores = np.array([p["score"] for p in pairs])
            for p, (at, found) in zip(pairs, negatives_in(own, asked, k, scores, negatives, share)):
                yield tuple(np.full(len(at), x) for x in (asked.ids[k], p["id"], p["score"])) + (own.ids[at], found)

    by_label = rows.withColumn("of", F.col("label"))
    near = _compared(by_label.where(anchors), by_label, dims, positive_rows, "anchor long, id long, score long")
    best = _first(near, ["anchor"], positives).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("scores"))
    every = rows.withColumn("of", F.lit(0).cast("long"))
    hard = _compared(every.join(best.checkpoint(), "id"), every, dims, negative_rows, "anchor long, positive long, positive_score long, id long, score long")
    return _first(hard, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
