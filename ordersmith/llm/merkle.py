"""Merkle manifests of grouped rows: one digest for a whole dataset, and a witness for every row.

Every row is a leaf. The leaves of a group, in order, are hashed `FANOUT` at a time until one
node is left, the group's root; the groups' roots, in order, give the dataset's root in the same
way. A row's witness holds the siblings on its way up to that root: with it, anyone can tell
whether a copy of the row is the one in the manifest, without any other row.

Leaves are appended one by one to a `Frontier`, which keeps only the open subtrees. A completed
subtree becomes one more node of the subtree above it and leaves its members a partial witness,
which each later completion extends. To spread a large group over many tasks, every aligned block
of leaves is appended to a frontier of its own, and the blocks' roots are then the
leaves of further appends. Witnesses come back the same way: a block's root receives its own,
and hands it to the block's leaves. No task holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ordersmith.session import checkpoint_root

FANOUT = 16
#: Levels of the tree in one block.
BLOCK_LEVELS = 3


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or `-` for null."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


class Frontier:
    """The open subtrees of a tree that grows by appending nodes from left to right."""

    def __init__(self, levels: int):
        self.open: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]  # (node, its first leaf, behind its last)
        self.witnesses: list[list[tuple[str, str]]] = []  # per leaf: the siblings before and behind, one pair a level

    def append(self, leaf: str) -> None:
        n = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (leaf, n, n + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        self.open[level].append(node)
        if len(self.open[level]) == FANOUT and level + 1 < len(self.open):
            self._complete(level)

    def _complete(self, level: int) -> None:
        members = self.open[level]
        nodes = [m[0] for m in members]
        for k, (_, begin, end) in enumerate(members):
            siblings = "".join(nodes[:k]), "".join(nodes[k + 1 :])
            for witness in self.witnesses[begin:end]:
                witness.append(siblings)
        self.open[level] = []
        self._add(level + 1, (digest(nodes), members[0][1], members[-1][2]))

    def close(self) -> str:
        """Complete every open subtree, however few members it has, and return the root."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0][0]


def levels_above(nodes: int) -> int:
    """Levels of hashing until this many nodes are one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def fold(leaf: str, witness: Sequence[str]) -> str:
    """The root that a leaf leads to by its witness, a list of the siblings before and behind it on each level."""
    for before, behind in zip(witness[::2], witness[1::2]):
        leaf = hashlib.sha256(f"{before}{leaf}{behind}".encode()).hexdigest()
    return leaf


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """The rows with `place`, their number from 0 within the group, and `size`, the group's rows.

    The rows are sorted over all tasks; only the counts per task and group are gathered, so a group
    may hold any share of them.
    """
    checkpoint_root(rows.sparkSession)
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).checkpoint()
    # The checkpoint fixes both the rows of each partition and their order.
    at = ordered.withColumn("__at", F.monotonically_increasing_id()).withColumn("__part", F.spark_partition_id())
    counts = at.groupBy(F.col(group).alias("__group"), F.col("__part").alias("__of")).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    whole = Window.partitionBy("__group")
    earlier = whole.orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__group", "__of", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"), F.sum("__n").over(whole).alias("size"))
    same = (F.col("__part") == F.col("__of")) & F.col(group).eqNullSafe(F.col("__group"))
    return at.join(starts, same).select(*rows.columns, (F.col("__at") - F.col("__first") + F.col("__before")).alias("place"), "size")


def _dealt(nodes: DataFrame, height: int) -> DataFrame:
    """Nodes (group, place, ...) dealt so that a task has whole blocks, each in order."""
    with_block = nodes.select("group", F.floor(F.col("place") / FANOUT**height).alias("block"), *[c for c in nodes.columns if c != "group"])
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_block.repartition(tasks, "group", "block").sortWithinPartitions("group", "block", "place", F.col("node").asc_nulls_first())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one block after the other; a block may run over several batches."""
    rows = (row for batch in batches for part in range(0, len(batch), 1024) for row in batch.slice(part, 1024).to_pylist())
    for _, members in groupby(rows, key=lambda r: (r["group"], r["block"])):
        yield list(members)


def _built(members: Sequence[dict], height: int) -> tuple[str, Frontier]:
    """Root and frontier of a block's nodes."""
    frontier = Frontier(min(height, levels_above(members[0]["size"])))
    for m in members:
        frontier.append(m["node"])
    return frontier.close(), frontier


def _grown(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves (group, place, size, node) and, level upon level, the roots of their blocks, down to one per group."""
    levels = [leaves]
    kind = StructType([leaves.schema["group"], *(StructField(n, LongType()) for n in ("place", "size")), StructField("node", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _blocks(batches):
            first = members[0]
            row = {"group": first["group"], "place": first["block"], "size": -(-first["size"] // FANOUT**height), "node": _built(members, height)[0]}
            yield pa.RecordBatch.from_pylist([row], to_arrow_schema(kind))

    most = leaves.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or most > 1:
        levels.append(_dealt(levels[-1].select("group", "place", "size", "node"), height).mapInArrow(run, kind).checkpoint())
        most = -(-most // FANOUT**height)
    return levels


def _handed_down(nodes: DataFrame, above: DataFrame, height: int, audit: bool = False) -> DataFrame:
    """Each node with its `witness` and `subroot`, from `above`, which has those of every block's root.

    For an audit, the nodes come with their own columns, and instead of the witness with its digest
    and the root to which it leads the `presented` leaf.
    """
    # A block's witness is a row ahead of its nodes, so it is sent once and not with every node.
    heads = above.withColumn("place", F.col("place") * FANOUT**height)
    both = nodes.unionByName(heads, allowMissingColumns=True)
    own = [f for f in nodes.schema if audit or f.name in ("group", "place")]
    found = ["proof_sha256", "folded_root"] if audit else []
    kind = StructType([*own, StructField("subroot", StringType()), *(StructField(n, StringType()) for n in found)])
    if not audit:
        kind = kind.add("witness", ArrayType(StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, *members in _blocks(batches):
            witnesses = _built(members, height)[1].witnesses
            for begin in range(0, len(members), 1024):
                rows = members[begin : begin + 1024]
                for row, levels in zip(rows, witnesses[begin:]):
                    witness = [side for siblings in levels for side in siblings] + head["witness"]
                    row["subroot"] = head["subroot"]
                    if audit:
                        row["proof_sha256"], row["folded_root"] = digest(witness), fold(row["presented"], witness)
                    else:
                        row["witness"] = witness
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(kind))

    return _dealt(both, height).mapInArrow(run, kind)


def audited(leaves: DataFrame, group: str, order: Sequence[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The leaves with their places in the manifest, and whether a copy of each row passes for the row itself.

    `leaves` has the column `leaf`, the digest of each row, and may have `presented`, the digest of a
    copy to check; without it the rows are checked against themselves. Behind its columns come
    `subroot` (the group's root), `root`, `proof_sha256` (digest of the witness, `subroot`'s siblings
    included), `folded_root` (what the witness and the presented digest lead to) and `verified`.

    A null group is a group of its own and comes first. Rows that are equal in `order` are ordered by
    their digests, so repeated rows are leaves of their own and the roots do not depend on the
    partitioning. Without rows there is no root and no result.
    """
    checkpoint_root(leaves.sparkSession)
    copy = F.col("presented") if "presented" in leaves.columns else F.col("leaf")
    keys = [F.col(c).alias(f"order{k}") for k, c in enumerate(order)]
    rows = leaves.select(F.col(group).alias("group"), *keys, F.col("leaf").alias("node"), copy.alias("presented"), F.struct(*leaves.columns).alias("row"))
    placed = numbered(rows.checkpoint(), "group", [f"order{k}" for k in range(len(order))] + ["node", "presented"])
    bottom = placed.select("group", "place", "size", "node", "presented", "row").checkpoint()
    levels = _grown(bottom, block_levels)
    # The groups' roots are the leaves of one more tree, whose order is that of the groups.
    roots = levels[-1].select(F.lit(0).alias("group"), F.col("group").alias("name"), "node")
    top = numbered(roots, "group", ["name"]).checkpoint()
    upper = _grown(top, block_levels)
    root = upper[-1].first()
    above = upper[-1].select("group", "place", F.array().cast("array<string>").alias("witness"), F.lit(None).cast("string").alias("subroot"))
    for nodes in reversed(upper[:-1]):
        above = _handed_down(nodes.select("group", "place", "size", "node"), above, block_levels)
    named = top.select("place", "name", F.col("node").alias("subroot"))
    above = above.drop("subroot", "group").join(named, "place").select(F.col("name").alias("group"), F.lit(0).cast("long").alias("place"), "witness", "subroot")
    for nodes in reversed(levels[1:-1]):
        above = _handed_down(nodes, above, block_levels)
    found = _handed_down(bottom, above, block_levels, audit=True)
    whole = F.lit(root["node"] if root else None).cast("string")
    return found.select("row.*", "subroot", whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))
