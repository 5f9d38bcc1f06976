"""Physical plans stay JVM-side, push work to the scan, and give the same rows at any partitioning."""

from inspect import unwrap

import pytest

from ordersmith import jobs
from ordersmith.inputs import Inputs
from ordersmith.plans import reports
from tests.compare import rows_of
from tests.conftest import data_root

CORE = [
    "clean_orders", "clean_customers", "clean_order_items", "clean_payments", "clean_products", "clean_sellers",
    "orders_without_items", "items_without_order", "items_without_product", "payments_without_order",
    "payment_mismatches", "delivered_unpaid", "cancelled_paid", "order_facts", "line_item_facts",
    "customer_summary", "product_performance",
]


# Jobs that write a table return it read back; the plans here are those of the rows that they write.


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_evaluation(spark, name):
    plan = _plan(unwrap(getattr(jobs, name))(spark, f"{data_root()}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["orders_without_items", "items_without_order", "items_without_product", "payments_without_order", "delivered_unpaid"])
def test_orphan_checks_are_anti_joins(spark, name):
    df = unwrap(getattr(jobs, name))(spark, f"{data_root()}/sf0.001")
    assert "LeftAnti" in df._jdf.queryExecution().optimizedPlan().toString()


def test_dedup_limits_rows_before_the_shuffle(spark):
    plan = _plan(unwrap(jobs.clean_customers)(spark, f"{data_root()}/sf0.001"))
    lines = plan.splitlines()
    exchange = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning(customer_unique_id" in l)
    assert any("WindowGroupLimit" in l for l in lines[exchange + 1:])


def test_filters_and_pruning_reach_the_scan(spark):
    plan = _plan(unwrap(jobs.clean_orders)(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(col0), Not(EqualTo(col0,order_id))]" in plan
    totals = _plan(jobs.item_totals(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<order_id:string,price:double,freight_value:double>" in totals


def test_summary_scans_each_table_at_most_twice(spark):
    source = f"{data_root()}/sf0.001"
    i = Inputs(spark, source)
    plan = _plan(reports.summary_in_one_pass(i.orders, i.customers, i.items, i.payments, i.products))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    for table in ("raw_orders", "raw_customers", "raw_order_items", "raw_order_payments", "raw_products"):
        assert 1 <= sum(f"/{table}.parquet" in line for line in scans) <= 2


@pytest.mark.parametrize("name", ["product_performance", "product_performance_by_product", "raw_column_profile"])
def test_distinct_counts_copy_no_rows(spark, name):
    assert "Expand" not in _plan(unwrap(getattr(jobs, name))(spark, f"{data_root()}/sf0.001"))


@pytest.mark.parametrize("name", ["order_facts", "customer_summary", "payment_mismatches", "clean_customers", "top_sellers_by_value"])
def test_same_rows_at_any_partitioning(spark, name):
    src = f"{data_root()}/odd"
    first = getattr(jobs, name)(spark, src).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = getattr(jobs, name)(spark, src).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    cols = list(first.columns)
    assert rows_of(first, cols) == rows_of(second, cols)
