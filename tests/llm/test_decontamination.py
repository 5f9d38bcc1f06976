"""Benchmark items planted in documents, against a search over all windows."""

import random

import pytest

from ordersmith.llm import decontamination
from ordersmith.llm.decontamination import HammingIndex, contaminated, without_contaminated


def words(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def case():
    rng = random.Random(13)
    items = [words(rng, rng.randrange(20, 90)) for _ in range(30)]
    rows, expected = [], set()
    for i in range(120):
        text = words(rng, rng.randrange(0, 400))
        if i % 3 == 0:
            k = rng.randrange(30)
            own = list(items[k])
            if i % 2:  # one word in the middle differs: 5 shingles of at least 16 on either side
                own[len(own) // 2] = "other"
            shared = len(own) - 4 - (5 if i % 2 else 0)
            if shared / (2 * (len(own) - 4) - shared) >= 0.8:
                expected.add((i, k))
            at = rng.randrange(len(text) + 1)
            text[at:at] = own
        rows.append((i, " ".join(w.upper() if rng.random() < 0.1 else w for w in text).replace(" w1", ", w1")))
    return rows, [(k, " ".join(w)) for k, w in enumerate(items)], expected


def test_planted_items_are_found(spark, documents, case):
    rows, items, expected = case
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(documents(rows), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    left = without_contaminated(documents(rows), found)
    assert {r["doc_id"] for r in left.collect()} == {i for i, _ in rows} - {i for i, _ in expected}


def test_portions_of_the_benchmark_find_the_same(spark, documents, case, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 7)
    rows, items, expected = case
    found = contaminated(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_index_finds_all_codes_in_the_radius():
    rng = random.Random(14)
    codes = [rng.getrandbits(64) for _ in range(300)]
    codes += [codes[0], codes[1] ^ 0xFFFFFF]
    index = HammingIndex(codes, 24)
    for _ in range(300):
        code = rng.choice(codes)
        for _ in range(rng.randrange(40)):
            code ^= 1 << rng.randrange(64)
        assert index.within(code) == {i for i, c in enumerate(codes) if (c ^ code).bit_count() <= 24}


def test_odd_rows(spark, documents):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "two words"), (None, "a b c d e f"), (4, "a b c d e f")], "item_id long, text string")
    docs = documents([(1, None), (2, ""), (3, "has two words in it"), (None, "two words"), (4, "x a b c d e f"), (4, "x a b c d e f")])
    got = sorted(((r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()), key=str)
    assert got == sorted([(3, 3), (None, 3), (4, 4), (4, 4), (4, None), (4, None)], key=str)
    assert contaminated(docs, benchmark.limit(0)).count() == 0
    assert contaminated(docs.limit(0), benchmark).count() == 0
