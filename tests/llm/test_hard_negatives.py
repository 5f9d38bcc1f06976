"""Mined negatives equal those of a search that scores every pair.

All vectors are made up for the test.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersmith.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int"


def brute_force(rows, every, positives=5, negatives=3):
    kept = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        kept[i] = (label, np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int))
    found = set()
    for a, (label, vector) in kept.items():
        if a % every:
            continue
        scored = sorted((-int(v @ vector), i, own) for i, (own, v) in kept.items() if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus]
            found.update((a, positive, rank, i, -minus, -m) for rank, (m, i, _) in enumerate(fits[:negatives], 1))
    return found


def table(spark, rows):
    return spark.createDataFrame(rows, ROWS).repartition(3)


@pytest.mark.parametrize("dims", [3, 64, 100])
def test_equals_brute_force(spark, dims):
    rng = np.random.default_rng(dims)
    centres = rng.standard_normal((40, dims))
    rows = [(i, (centres[rng.integers(40)] + rng.standard_normal(dims) * 0.6).astype(np.float32).tolist(), int(rng.integers(4))) for i in range(900)]
    # Ties, a lone label, and rows that take no part.
    rows += [(2000 + i, rows[0][1], i % 3) for i in range(30)] + [(3000, rows[1][1], 9), (3010, [0.0] * dims, 1)]
    rows += [(None, rows[0][1], 0), (3020, None, 0), (3030, rows[0][1], None), (3040, [None] + [1.0] * (dims - 1), 0), (3050, [float("nan")] + [1.0] * (dims - 1), 1), (3060, [float("-inf")] * dims, 1)]
    found = hard_negatives.mine(table(spark, rows).withColumn("score", F.lit("clash")), "id % 10 = 0").collect()
    expected = brute_force(rows, 10)
    assert len(found) == len(expected) > 500
    assert {tuple(r) for r in found} == expected


def test_several_blocks(spark):
    """More rows than a block holds, most of them with one label."""
    rng = np.random.default_rng(1)
    n = hard_negatives.ROWS_IN_BLOCK + 3000
    rows = [(i, v, int(i % 8 == 0)) for i, v in enumerate(rng.standard_normal((n, 8)).astype(np.float32).tolist())]
    found = hard_negatives.mine(table(spark, rows), "id % 1000 = 0").collect()
    assert {tuple(r) for r in found} == brute_force(rows, 1000)


def test_intervals_hold_every_score():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.standard_normal((500, 64)) * 40)
    coded = hard_negatives.Coded.of(np.arange(500), np.zeros(500, int), vectors)
    widths = []
    for k in range(50):
        low, high = coded.interval(coded, k)
        scores = vectors @ vectors[k]
        assert ((low <= scores) & (scores <= high)).all()
        widths.append(np.median((high - low) / coded.length / coded.length[k]))
    assert np.mean(widths) < 0.7  # of a possible range of 2


def test_no_rows(spark):
    assert hard_negatives.mine(table(spark, [(1, None, 3)]), "id % 50 = 0").count() == 0
