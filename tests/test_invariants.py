"""Laws that tie the jobs together: partitions of inputs, sums that must agree, uniqueness."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ordersmith import jobs
from ordersmith.inputs import Inputs
from ordersmith.plans import quality
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _count(df):
    return df.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_orphans_plus_matches_equal_input(spark, folder):
    i = Inputs(spark, f"{data_root()}/{folder}")
    matched = i.items.join(i.orders.select("order_id"), "order_id", "left_semi")
    assert _count(quality.items_without_order(i.items, i.orders)) + _count(matched) == _count(i.items)
    with_lines = i.orders.join(i.items.select("order_id"), "order_id", "left_semi")
    assert _count(quality.orders_without_items(i.orders, i.items)) + _count(with_lines) == _count(i.orders)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sums_agree_across_jobs(spark, folder):
    src = f"{data_root()}/{folder}"
    facts = jobs.order_facts(spark, src)
    n_facts = _count(facts)
    assert facts.select("order_id", "customer_unique_id").distinct().count() == n_facts
    assert jobs.customer_summary(spark, src).agg(F.sum("total_orders")).first()[0] == n_facts
    assert jobs.monthly_revenue_by_state(spark, src).agg(F.sum("orders")).first()[0] == n_facts
    assert jobs.order_status_funnel(spark, src).agg(F.sum("orders")).first()[0] == _count(jobs.clean_orders(spark, src))
    summary = jobs.customer_summary(spark, src)
    assert jobs.customer_status_by_state(spark, src).agg(F.sum("customers")).first()[0] == _count(summary)
    assert _count(jobs.order_facts_include_unpaid(spark, src)) >= n_facts
    exact = {r.order_id for r in jobs.payment_mismatches_exact(spark, src).collect()}
    assert {r.order_id for r in jobs.payment_mismatches(spark, src).collect()} <= exact
    any_spelling = {r.order_id for r in jobs.cancelled_paid_any_spelling(spark, src).collect()}
    assert {r.order_id for r in jobs.cancelled_paid(spark, src).collect()} <= any_spelling


@pytest.mark.parametrize("folder", FOLDERS)
def test_orphan_report_sums_to_checks(spark, folder):
    src = f"{data_root()}/{folder}"
    report = {r.orphan_kind: r.n for r in jobs.orphan_report(spark, src).groupBy("orphan_kind").agg(F.sum("n_rows").alias("n")).collect()}
    expected = {
        "order_without_items": _count(jobs.orders_without_items(spark, src)),
        "item_without_order": _count(jobs.items_without_order(spark, src)),
        "item_without_product": _count(jobs.items_without_product(spark, src)),
        "payment_without_order": _count(jobs.payments_without_order(spark, src)),
    }
    assert {k: report.get(k, 0) for k in expected} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeat_purchase_law(spark, folder):
    src = f"{data_root()}/{folder}"
    i = Inputs(spark, src)
    dist = jobs.repeat_purchase_distribution(spark, src)
    total = dist.agg(F.sum(F.col("n_orders") * F.col("persons"))).first()[0]
    assert total == i.orders.join(i.customers_by_account.select("customer_id"), "customer_id", "left_semi").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_issues_log_agrees_with_summary(spark, folder):
    src = f"{data_root()}/{folder}"
    (summary,) = jobs.quality_summary(spark, src).collect()
    log = {r.issue_type: r for r in jobs.issues_log(spark, src).collect()}
    assert len(log) == 7
    assert log["orphaned_orders"]["count"] == summary.orphaned_orders_count
    assert log["payment_mismatches"]["count"] == summary.payment_mismatch_count
    assert log["cancelled_but_paid"]["count"] == summary.cancelled_but_paid_count
    assert all(r.job_run_timestamp == summary.job_run_timestamp for r in log.values())


def test_csv_header_is_explicit(spark):
    from ordersmith.sources.csv_landing import write_csv_landing
    from ordersmith.sources.raw import read_raw

    src = f"{data_root()}/sf0.001"
    folder = tempfile.mkdtemp(prefix="csv-header-") + "/orders"
    raw = Inputs(spark, src).raw_orders
    write_csv_landing(raw, folder)
    with_header = read_raw(spark, folder, "raw_orders", fmt="csv", header=True)
    as_data = read_raw(spark, folder, "raw_orders", fmt="csv", header=False)
    assert with_header.count() == raw.count()
    header_lines = as_data.where(F.col("col0") == "col0").count()
    assert header_lines >= 1
    assert as_data.count() == raw.count() + header_lines
