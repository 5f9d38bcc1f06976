"""Manifests equal those of a plain recursive tree, and their witnesses tell every altered copy.

All rows are made up for the test.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordersmith.llm import merkle

ROWS = "doc_id long, text string, source string"


def plain_tree(nodes):
    """Root of the nodes, and the joined siblings of each one on its way there."""
    proofs = [""] * len(nodes)
    spans = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), merkle.FANOUT)
        for begin in runs:
            members = range(begin, min(begin + merkle.FANOUT, len(nodes)))
            for k in members:
                for leaf in spans[k]:
                    proofs[leaf] += "".join(nodes[j] for j in members if j != k)
        spans = [sum(spans[b : b + merkle.FANOUT], []) for b in runs]
        nodes = [hashlib.sha256("".join(nodes[b : b + merkle.FANOUT]).encode()).hexdigest() for b in runs]
    return nodes[0], proofs


def expected(rows):
    def leaf(row):
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: ([x[1] for x in sorted(groups[name])],) for name in names}
    trees = {name: (leaves, *plain_tree(list(leaves))) for name, (leaves,) in trees.items()}
    root, above = plain_tree([trees[name][1] for name in names])
    return sorted(
        (leaf, trees[name][1], root, hashlib.sha256((proof + up).encode()).hexdigest())
        for name, up in zip(names, above)
        for leaf, proof in zip(trees[name][0], trees[name][2])
    )


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_a_plain_tree(spark, levels):
    # With one level a block has 16 leaves, so the large group needs blocks of blocks of blocks.
    rng = random.Random(11)
    rows = [(i, f"Text {rng.random()}", "hot") for i in range(700)]
    rows += [(1000 + i, rng.choice(["Überall", "", None, "x" * 5000]), rng.choice([None, "", "é", "z", "Z"])) for i in range(60)]
    rows += [(2000 + i, "Own", f"site{i}") for i in range(40)] + [(None, None, None), (None, None, None), (5, "Text", "hot"), (16, "t", "w")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, ROWS).repartition(5)
    altered = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    leaves = docs.select("*", F.lit("clash").alias("node"), merkle.leaf_digest(docs.columns).alias("leaf"), merkle.leaf_digest(["doc_id", altered, "source"]).alias("presented"))
    found = merkle.audited(leaves, "source", ["doc_id"], levels).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected(rows)
    for r in found:
        same = r["doc_id"] is None or r["doc_id"] % 5 or r["text"] is None or r["text"] == r["text"].lower()
        assert r["verified"] == bool(same) == (r["folded_root"] == r["root"])
        assert r["node"] == "clash"


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257])
def test_sizes_around_whole_runs(spark, n):
    rows = [(i, "A", "s") for i in range(n)]
    docs = spark.createDataFrame(rows, ROWS)
    found = merkle.audited(docs.select("*", merkle.leaf_digest(docs.columns).alias("leaf")), "source", ["doc_id"]).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected(rows)
    assert all(r["verified"] for r in found)


def test_no_rows(spark):
    docs = spark.createDataFrame([], ROWS)
    assert merkle.audited(docs.select("*", merkle.leaf_digest(docs.columns).alias("leaf")), "source", ["doc_id"]).count() == 0
