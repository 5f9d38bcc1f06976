"""Scores, classes and causes, with expected rows worked out by hand. All rows are made up for the tests."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from ordersmith import config, jobs
from ordersmith.plans import quality, ranking
from ordersmith.schemas import RAW_SCHEMAS
from ordersmith.sources.tables import read_table
from tests.conftest import data_root

ITEMS = "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date timestamp, price double, freight_value double, total_price double"


def lines(spark, rows):
    return spark.createDataFrame([(o, n, p, "s", None, price, freight, None if freight is None else price + freight) for o, n, p, price, freight in rows], ITEMS)


def test_sums_below_equal_brute_force(spark):
    rng = random.Random(5)
    values = [rng.choice([0, 1, -1, rng.randrange(-(10**6), 10**6), rng.randrange(10**12)]) for _ in range(600)]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, n long")
    found = ranking.with_sum_below(rows, F.col("v"), F.col("n"), "below").collect()
    assert len(found) == len(values)
    for row in found:
        assert row["below"] == sum(n for n, v in enumerate(values) if v < row["v"])


def test_scores_of_ties_and_missing_dates(spark):
    facts = [("a", datetime(2024, 2, 1), 5.0), ("a", datetime(2024, 2, 29), 5.0), ("b", datetime(2024, 3, 2), 10.0), ("c", None, 1.0), ("d", None, 99.0), ("e", datetime(2020, 1, 1), 10.0)]
    frame = spark.createDataFrame(facts, "customer_unique_id string, order_purchase_timestamp timestamp, order_paid_total double")
    found = {r[0]: tuple(r)[1:] for r in ranking.customer_rfm_scores(frame, "2024-03-01").collect()}
    assert found == {
        "a": (1, 2, 10.0, 4, 5, 2),
        "b": (-1, 1, 10.0, 5, 1, 2),
        "c": (None, 1, 1.0, 1, 1, 1),
        "d": (None, 1, 99.0, 1, 1, 5),
        "e": (1521, 1, 10.0, 3, 1, 2),
    }


def test_products_on_a_bound(spark):
    sold = lines(spark, [("o", "1", "top", 80.0, 0.0), ("o", "2", "x", 7.5, 0.0), ("p", "1", "y", 7.5, None), ("p", "2", "last", 5.0, 1.0), ("p", "3", "free", 0.0, 1.0)])
    found = {r["product_id"]: (r["share_ahead"], r["abc_class"]) for r in ranking.product_abc_classes(sold).collect()}
    assert found == {"top": (0.0, "A"), "x": (0.8, "B"), "y": (0.8, "B"), "last": (0.95, "C"), "free": (1.0, "C")}
    nothing = ranking.product_abc_classes(lines(spark, [("o", "1", "free", 0.0, 1.0)])).first()
    assert (nothing["item_value"], nothing["share_ahead"], nothing["abc_class"]) == (0.0, None, "C")


def test_causes_of_mismatches(spark):
    one, two = ("1", "p", 10.0, 2.0), ("2", "q", 5.0, None)
    orders = {"repeated": ([one, one], 12.0), "freight": ([one, two], 17.0), "both": ([one, one, two], 17.01), "under": ([one], 1.0), "over": ([one], 50.0), "fine": ([one], 12.01)}
    items = lines(spark, [(name, *line) for name, (own, _) in orders.items() for line in own])
    payments = spark.createDataFrame([(name, paid) for name, (_, paid) in orders.items()], "order_id string, payment_value double")
    found = {r["order_id"]: (r["cause"], r["corrected_due"]) for r in quality.payment_mismatch_causes(items, payments).collect()}
    assert found == {
        "repeated": ("repeated_lines", 12.0),
        "freight": ("missing_freight", 17.0),
        "both": ("both", 17.0),
        "under": ("underpaid", None),
        "over": ("overpaid", None),
    }


def test_lost_lines_are_written(spark, tmp_path):
    source = f"{data_root()}/odd"
    counted = {r["outcome"]: r["lines"] for r in jobs.lines_lost_before_marts(spark, source, output_root=str(tmp_path)).collect()}
    lost = read_table(spark, str(tmp_path), config.ISSUES_ZONE, "lost_order_lines")
    assert set(counted) == set(quality.LINE_OUTCOMES)
    assert lost.count() == sum(n for outcome, n in counted.items() if outcome != "kept")
    assert sum(counted.values()) == jobs.Inputs(spark, source).raw_order_items.count()


def test_empty_landings(spark, tmp_path):
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.customer_rfm_scores, jobs.product_abc_classes, jobs.payment_mismatch_causes):
        assert job(spark, str(tmp_path)).count() == 0
    lost = jobs.lines_lost_before_marts(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in lost} == {(outcome, 0, 0.0) for outcome in quality.LINE_OUTCOMES}
