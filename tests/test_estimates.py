"""Approximate and sampled jobs stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from ordersmith import jobs
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _within(estimate, exact, rel, slack=2):
    return abs(estimate - exact) <= max(rel * exact, slack)


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_reach_close_to_exact(spark, folder):
    src = f"{data_root()}/{folder}"
    facts = jobs.line_item_facts(spark, src)
    exact = facts.groupBy("product_id").agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("customer_unique_id").alias("p")
    )
    got = jobs.approx_product_reach(spark, src).join(exact, "product_id", "full").toPandas()
    assert got["approx_customers"].notna().all() and got["c"].notna().all()
    ok = [_within(a, e, 0.05) for a, e in zip(got.approx_customers, got.c)]
    ok += [_within(a, e, 0.05) for a, e in zip(got.approx_persons, got.p)]
    assert sum(ok) >= 0.99 * len(ok)
    assert all(_within(a, e, 0.10) for a, e in zip(got.approx_customers, got.c))


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_active_persons_close_to_exact(spark, folder):
    src = f"{data_root()}/{folder}"
    got = jobs.approx_monthly_active_persons(spark, src).toPandas()
    from ordersmith.inputs import Inputs

    i = Inputs(spark, src)
    ts = F.col("order_purchase_timestamp")
    exact = (
        i.orders.join(i.customers_by_account, "customer_id")
        .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_unique_id").alias("persons"))
        .toPandas()
    )
    merged = got.merge(exact, on=["year", "month", "customer_state"], how="outer", suffixes=("", "_x"))
    assert len(merged) == len(got) == len(exact)
    assert (merged.orders == merged.orders_x).all()
    assert all(_within(a, e, 0.10) for a, e in zip(merged.approx_persons, merged.persons))


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_quantiles_within_rank_error(spark, folder):
    src = f"{data_root()}/{folder}"
    got = jobs.approx_delivery_quantiles(spark, src).toPandas()
    facts = jobs.order_facts(spark, src).where(F.col("days_to_delivery").isNotNull())
    values = facts.select("customer_state", "days_to_delivery").toPandas()
    for row in got.itertuples():
        vals = values[values.customer_state == row.customer_state].days_to_delivery
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(vals)
            assert (vals < v).sum() <= q * n + 0.01 * n
            assert (vals > v).sum() <= (1 - q) * n + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_profile_estimates(spark, folder):
    src = f"{data_root()}/{folder}"
    approx = jobs.approx_column_profile(spark, src).toPandas()
    exact = jobs.raw_column_profile(spark, src).toPandas()
    m = approx.merge(exact, on=["table_name", "column_name"], suffixes=("", "_e"))
    assert len(m) == len(exact) == len(approx)
    assert (m.rows == m.rows_e).all() and (m.null_count == m.null_count_e).all()
    assert all(_within(a, e, 0.05) for a, e in zip(m.approx_distinct, m.distinct_count))


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    src = f"{data_root()}/{folder}"
    items = jobs.clean_order_items(spark, src)
    n = items.count()
    exact = items.where(F.col("seller_id").isNotNull()).groupBy("seller_id").count().toPandas()
    got = jobs.heavy_hitter_sellers(spark, src).toPandas().set_index("seller_id")
    for row in exact.itertuples():
        if row.count >= 0.01 * n:
            assert row.seller_id in got.index
        if row.count < 0.009 * n:
            assert row.seller_id not in got.index
    for sid, r in got.iterrows():
        true = int(exact[exact.seller_id == sid]["count"].iloc[0])
        assert abs(r.approx_lines - true) <= 0.001 * n
        assert abs(r.share - true / n) <= 0.001


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_size_and_stability(spark, folder):
    src = f"{data_root()}/{folder}"
    f = 0.2
    population = jobs.order_facts_include_unpaid(spark, src).count()
    a = jobs.sampled_order_audit(spark, src, fraction=f, seed=7)
    rows = a.collect()
    bound = 4 * math.sqrt(f * (1 - f) * population) + 1
    assert abs(len(rows) - f * population) <= bound
    keys = [(r.order_id, r.customer_unique_id) for r in rows]
    assert len(keys) == len(set(keys))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = jobs.sampled_order_audit(spark, src, fraction=f, seed=7).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(keys) == sorted((r.order_id, r.customer_unique_id) for r in again)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_counts_account_for_every_raw_row(spark, folder):
    src = f"{data_root()}/{folder}"
    counts = {(r.table_name, r.reason): r.rejected_rows for r in jobs.cleaning_reject_counts(spark, src).collect()}
    assert len(counts) == 15
    clean = {
        "raw_orders": jobs.clean_orders,
        "raw_customers": jobs.clean_customers,
        "raw_order_items": jobs.clean_order_items,
        "raw_order_payments": jobs.clean_payments,
        "raw_sellers": jobs.clean_sellers,
    }
    from ordersmith.inputs import Inputs

    i = Inputs(spark, src)
    for table, job in clean.items():
        rejected = sum(v for (t, _), v in counts.items() if t == table)
        assert i.raw(table).count() == job(spark, src).count() + rejected, table
