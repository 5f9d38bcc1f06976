"""Repeated passages against a brute-force count of every window."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ordersmith.llm.passages import repeated_passages, without_passages

WINDOW = 35


def brute(texts, window=WINDOW):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return out


def found(docs):
    rows = without_passages(repeated_passages(docs, WINDOW), WINDOW).collect()
    return [(r["id"], r["n_words"], r["n_removed"], r["kept"], r["kept_sha256"]) for r in rows]


def words(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}é"[: rng.randrange(3, 8)] for _ in range(n))


def test_equals_brute_force(documents):
    rng = random.Random(5)
    shared = [words(rng, n) for n in (34, 35, 36, 50, 200)]
    texts = [None, "", "  \n", "one", "a " * 36, "a " * 35, "a b " * 60, "x" * 5000, "nbsp\u00a0joins words " * 20]
    for _ in range(60):
        parts = [words(rng, rng.randrange(0, 90)) for _ in range(3)]
        texts.append(f" {rng.choice(shared)}\n".join(parts) if rng.random() < 0.7 else "\t".join(parts))
    texts += [texts[20]] * 3 + [words(rng, 30_000), words(rng, 400, 2)]
    expected = brute(texts)
    assert sorted(found(documents(texts))) == [(i, *row) for i, row in enumerate(expected)]
    assert sum(row[1] > 0 for row in expected) > 20


def test_rows_with_equal_and_missing_ids(documents):
    rng = random.Random(6)
    a, b = words(rng, 60), words(rng, 60)
    pairs = [(1, a), (1, b), (None, a), (None, "short"), (2, "x " + b), (2, "x " + b)]
    expected = sorted(((i, *row) for (i, _), row in zip(pairs, brute([t for _, t in pairs]))), key=str)
    assert sorted(found(documents(pairs)), key=str) == expected


def test_windows_with_half_a_hash_in_common_differ(documents):
    # The last words are chosen so that the upper 32 bits of both windows' hashes are equal.
    start = " ".join(f"w{i}" for i in range(34))
    texts = [f"{start} x{i}" for pair in ((11604, 49519), (70303, 74243), (92170, 99639)) for i in pair]
    assert sorted(found(documents(texts))) == [(i, *row) for i, row in enumerate(brute(texts))]


def test_no_documents(documents):
    assert found(documents([])) == []


def test_window_must_hold_an_anchor(documents):
    with pytest.raises(ValueError):
        repeated_passages(documents(["a"]), 5)
