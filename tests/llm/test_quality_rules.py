"""Text statistics against plain Python, and rules on held-out labels."""

import random
import re
from collections import Counter

import numpy as np

from ordersmith.llm.quality_rules import RATIOS, judge, learn_rules, rules_from_labels
from ordersmith.llm.text_statistics import with_statistics


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if seen[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_python(documents):
    rng = random.Random(4)
    texts = [None, "", "\n\n", "a", "a b c a b c", "x\nx\n x\n\n\nx", "ß#é$ 𝒳𝒳 <>|", "a\u00a0b\x1cc d", "q" * 3000, "long wörd " * 20_000]
    texts += [" ".join(rng.choice(["a", "bé", "c\n", "d#", "e\r", "\n"]) for _ in range(rng.randrange(80))) for _ in range(60)]
    rows = with_statistics(documents(texts)).collect()
    got = {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in rows}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def made_up_documents(rng, n):
    """Clean prose, and texts littered with symbols whose label is 0."""
    rows = []
    for i in range(n):
        bad = rng.random() < 0.4
        words = [f"w{rng.randrange(3000)}" + ("###" if bad and rng.random() < 0.5 else "") for _ in range(rng.randrange(60, 200))]
        rows.append((i, " ".join(words), int(not bad)))
    return rows


def test_rules_hold_on_other_documents(spark, documents):
    rows = made_up_documents(random.Random(7), 600)
    docs = documents([(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows if i < 300], "doc_id long, quality int, toxic int")
    rules = rules_from_labels(docs, labels)
    assert rules and rules == rules_from_labels(docs.repartition(7), labels)
    kept = {r["doc_id"]: r["kept"] for r in judge(docs, rules).collect()}
    assert np.mean([kept[i] == bool(q) for i, _, q in rows if i >= 300]) > 0.97


def test_without_labels_only_the_base_rules_speak(spark, documents):
    docs = documents(["word " * 60, " ".join(map(str, range(60))), "short", None])
    rules = rules_from_labels(docs, spark.createDataFrame([(None, 0, 0), (1, None, 0)], "doc_id long, quality int, toxic int"))
    assert rules == []
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge(docs, rules).collect()} == {
        0: (True, False), 1: (False, True), 2: (True, False), 3: (True, False)
    }


def test_all_labels_alike():
    table = {r: np.arange(40.0) for r in RATIOS}
    assert learn_rules(table, np.zeros(40, bool)) == []
    assert len(learn_rules(table, np.ones(40, bool))) <= 1
