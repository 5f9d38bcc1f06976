"""The whole pipeline over odd tables, and that each stage's decisions take effect."""

import random

import numpy as np

import corpus_pipeline
from ordersmith.llm import jobs, sampled_pieces


def test_stages_take_effect(spark, documents, tmp_path):
    rng = random.Random(15)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    item, copy = prose(60), prose(200)
    rows = [(1, prose(200)), (2, copy), (3, copy), (4, "too short"), (5, f"{prose(90)} {item} {prose(90)}"), (6, f"{prose(90)} a.b@example.com"), (7, None), (6, f"{prose(90)} {item} {prose(90)}")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [1, 2, 6]
    assert "a.b@" not in found[6]["text"] and "@example.org" in found[6]["text"]
    with open(jobs.piece_model(), "rb") as file:
        pieces = sampled_pieces.Pieces.from_model(file.read(), 1.0)
    assert sampled_pieces.decode(np.array(found[1]["pieces"]), pieces) == rows[0][1]


def test_documents_keep_their_columns(spark, documents, tmp_path):
    """Columns that are named like those that the stages work with come through unchanged."""
    rng = random.Random(16)
    text = " ".join(f"w{rng.randrange(5000)}" for _ in range(200))
    docs = documents([(1, text), (2, "too short")]).selectExpr("*", "-1 AS n_words", "'mine' AS kept", "'own' AS `row`", "7 AS n_entities", "'r' AS rule", "5 AS id")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "no such words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [tuple(r)[5:11] for r in found] == [(-1, "mine", "own", 7, "r", 5)]
    assert found[0]["lossless"] and found[0]["text"] == text


def test_no_documents(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_encoding_holds_one_python_worker_per_task(spark, documents, tmp_path):
    found = corpus_pipeline.encode(spark, documents(["some words", None]), str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("ArrowEvalPython") == 1
    assert sorted((r["doc_id"], len(r["pieces"]) > 0, r["lossless"]) for r in found.collect()) == [(0, True, True), (1, False, True)]
