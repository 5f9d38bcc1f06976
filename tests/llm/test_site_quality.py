"""Classification of documents that are made up for the tests, and what a site's record adds."""

import random

import numpy as np
import pytest

from ordersmith.llm.site_quality import judge_documents, with_site_record


def made_up(rng, n):
    """(id, text, site, good, toxic): toxic texts have words of their own, bad ones are full of symbols."""
    rows = []
    for i in range(n):
        kind = rng.choice(["good", "good", "toxic", "bad"])
        extra = {"good": "", "toxic": " vileword{}", "bad": " ###$$"}[kind]
        words = [f"w{rng.randrange(900)}" + (extra.format(rng.randrange(5)) if rng.random() < 0.3 else "") for _ in range(80)]
        rows.append((i, " ".join(words), f"site{i % 5}", int(kind != "bad"), int(kind == "toxic")))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(random.Random(12), 900)
    docs = spark.createDataFrame([(i, t, s, "en") for i, t, s, *_ in rows], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, g, t) for i, _, _, g, t in rows if i < 500], "doc_id long, quality int, toxic int")
    kept = {r["id"]: r["kept"] for r in judge_documents(docs, labels, "source", "lang").collect()}
    assert len(kept) == 900
    assert np.mean([kept[i] == bool(g and not t) for i, _, _, g, t in rows if i >= 500]) > 0.95


def test_record_of_a_site_moves_undecided_documents(spark):
    rows = [(i, "fine", "a", 0.95, 0.05) for i in range(200)] + [(1000 + i, "poor", "a", 0.05, 0.05) for i in range(200)]
    rows += [(5000, "fine", "a", 0.5, 0.05), (5001, "poor", "a", 0.5, 0.05), (5002, "new", "b", 0.5, 0.05)]
    chances = spark.createDataFrame(rows, "id long, site string, section string, good double, toxic double")
    score = {r["id"]: r["good_score"] for r in with_site_record(chances).collect()}
    assert score[5001] < 0.3 < score[5002] < 0.7 < score[5000]
    assert len(score) == len(rows)


def test_lone_documents_keep_their_own_chance(spark):
    """However many sites have a single document, their differences are chance and say nothing."""
    rng = random.Random(3)
    rows = [(i, "", f"site{i}", rng.choice([0.1, 0.6, 0.9]), 0.05) for i in range(400)]
    chances = spark.createDataFrame(rows, "id long, section string, site string, good double, toxic double")
    for row in with_site_record(chances).collect():
        assert row["good_score"] == pytest.approx(rows[row["id"]][3], abs=1e-6)


def test_records_equal_a_plain_computation(spark):
    rng = random.Random(4)
    rows = [(i, f"part{rng.randrange(3)}", f"site{i % 7}", rng.betavariate(1 + i % 7, 2), 0.05) for i in range(300)]
    chances = spark.createDataFrame(rows, "id long, section string, site string, good double, toxic double")
    good = np.array([r[3] for r in rows])
    mean, by_site = good.mean(), {s: good[[r[2] == s for r in rows]] for s in {r[2] for r in rows}}
    between = sum(len(g) * (g.mean() - mean) ** 2 for g in by_site.values()) - (len(by_site) - 1) * mean * (1 - mean)
    spread = between / (len(rows) - sum(len(g) ** 2 for g in by_site.values()) / len(rows))
    strength = min(max(mean * (1 - mean) / max(spread, 1e-9) - 1, 1), 1e4)
    for row in with_site_record(chances).collect():
        own = rows[row["id"]]
        others = [r for r in rows if r[2] == own[2] and r[0] != own[0]]
        section = [r[3] for r in others if r[1] == own[1]]
        site = (sum(r[3] for r in others) + strength * mean) / (len(others) + strength)
        record = (sum(section) + strength * site) / (len(section) + strength)
        odds = own[3] / (1 - own[3]) * record / (1 - record) * (1 - mean) / mean
        assert row["good_score"] == pytest.approx(odds / (1 + odds), abs=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (1, "", "s", "en"), (None, "some words", "s", None)]])
def test_odd_documents_without_labels(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["kept"] for r in judge_documents(docs, labels, "source", "lang").collect()] == [True] * len(rows)
