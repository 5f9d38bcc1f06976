"""Whole runs write tables equal to their jobs, append reports once per run, and survive a stop."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ordersmith import config, jobs
from ordersmith.plans import pipeline
from ordersmith.sources.tables import read_table
from tests.compare import rows_of
from tests.conftest import data_root


def _same(a, b):
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    pa, pb = a.toPandas(), b.select(*cols).toPandas()
    assert rows_of(pa, cols) == rows_of(pb, cols)


@pytest.fixture(scope="module")
def run_root(spark):
    root = tempfile.mkdtemp(prefix="ordersmith-run-")
    issues = jobs.daily_run(spark, f"{data_root()}/sf0.01", output_root=root)
    return root, issues


def test_daily_run_writes_every_table_equal_to_its_job(spark, run_root):
    root, issues = run_root
    src = f"{data_root()}/sf0.01"
    expected = {
        (config.CLEAN_ZONE, "orders"): jobs.clean_orders,
        (config.CLEAN_ZONE, "customers"): jobs.clean_customers,
        (config.CLEAN_ZONE, "order_items"): jobs.clean_order_items,
        (config.CLEAN_ZONE, "payments"): jobs.clean_payments,
        (config.CLEAN_ZONE, "products"): jobs.clean_products,
        (config.CLEAN_ZONE, "sellers"): jobs.clean_sellers,
        (config.ISSUES_ZONE, "orphaned_orders_oi"): jobs.orders_without_items,
        (config.ISSUES_ZONE, "orphaned_oi_orders"): jobs.items_without_order,
        (config.ISSUES_ZONE, "orphaned_oi_products"): jobs.items_without_product,
        (config.ISSUES_ZONE, "orphaned_payments_orders"): jobs.payments_without_order,
        (config.ISSUES_ZONE, "inconsistent_payments"): jobs.payment_mismatches,
        (config.ISSUES_ZONE, "delivered_no_payments"): jobs.delivered_unpaid,
        (config.ISSUES_ZONE, "cancelled_with_payments"): jobs.cancelled_paid,
        (config.CLEAN_ZONE, "order_facts_table"): jobs.order_facts,
        (config.CLEAN_ZONE, "order_line_item_facts_table"): jobs.line_item_facts,
        (config.CLEAN_ZONE, "customer_summary_table"): jobs.customer_summary,
        (config.CLEAN_ZONE, "product_performance_table"): jobs.product_performance,
    }
    for (zone, name), job in expected.items():
        _same(job(spark, src), read_table(spark, root, zone, name))
    _same(jobs.issues_log(spark, src), issues)


def test_partitioned_marts_and_catalog(spark, run_root):
    root, _ = run_root
    import os

    assert any(p.startswith("year=") for p in os.listdir(f"{root}/clean/order_facts_table"))
    assert any(p.startswith("customer_state=") for p in os.listdir(f"{root}/clean/customer_summary_table"))
    assert spark.table("clean.orders").count() == read_table(spark, root, "clean", "orders").count()


def test_rerun_after_stop_equals_single_run(spark, run_root):
    root, _ = run_root
    src = f"{data_root()}/sf0.01"
    single = {r.table_name: r.rows for r in pipeline.output_row_counts(spark, root).collect()}
    for stop in (3, 12, 18):
        rerun = {r.table_name: r.rows for r in jobs.rerun_after_stop(spark, src, stop_after_tables=stop).collect()}
        assert rerun == single
    assert single["data_quality_summary_table"] == 1 and single["issues_log_table"] == 7


def test_quality_history_appends_one_row_per_run(spark):
    root = tempfile.mkdtemp(prefix="ordersmith-history-")
    hist = jobs.quality_history(spark, f"{data_root()}/sf0.01", output_root=root).toPandas()
    assert len(hist) == 2 and hist.job_run_timestamp.nunique() == 2
    counts = hist.drop(columns="job_run_timestamp")
    assert (counts.iloc[0] == counts.iloc[1]).all()
    log = read_table(spark, root, "inconsistencies", "issues_log_table").toPandas()
    assert len(log) == 14
    # Running a day again adds nothing.
    jobs.quality_history(spark, f"{data_root()}/sf0.01", output_root=root, days=("2024-03-02",))
    assert read_table(spark, root, "inconsistencies", "data_quality_summary_table").count() == 2
    assert read_table(spark, root, "inconsistencies", "issues_log_table").count() == 14


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_landing_round_trip(spark, folder):
    from ordersmith.inputs import Inputs
    from ordersmith.schemas import RAW_SCHEMAS
    from ordersmith.sources.raw import read_raw

    src = f"{data_root()}/{folder}"
    root = tempfile.mkdtemp(prefix="ordersmith-csv-")
    counts = {r.table_name: r.rows for r in jobs.raw_csv_ingest(spark, src, landing_root=root).collect()}
    for table in RAW_SCHEMAS:
        original = Inputs(spark, src).raw(table)
        back = read_raw(spark, f"{root}/{table}", table, fmt="csv")
        assert counts[table] == original.count()
        # Empty text and NULL may not be told apart in CSV; compare with empty text as NULL.
        def norm(df):
            return df.select(
                *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
            )
        assert norm(original).exceptAll(norm(back)).count() == 0
        assert norm(back).exceptAll(norm(original)).count() == 0
        assert spark.table(f"raw.{table}").count() == counts[table]


def test_register_raw_tables_lists_stored_schema(spark):
    rows = jobs.register_raw_tables(spark, f"{data_root()}/sf0.01").collect()
    assert len(rows) == 8 + 5 + 7 + 5 + 9 + 2 + 4
    orders = [r for r in rows if r.table_name == "raw_orders"]
    assert [r.column_name for r in orders] == [f"col{i}" for i in range(8)]
    assert {r.data_type for r in rows} == {"string", "bigint", "double"}
    assert spark.table("raw.raw_products").count() > 0


def test_evolve_schema_adds_column_and_rejects_type_change(spark):
    from ordersmith.sources.catalog import evolve_and_append

    root = tempfile.mkdtemp(prefix="ordersmith-evolve-")
    src = f"{data_root()}/sf0.01"
    out = jobs.evolve_schema_on_write(spark, src, output_root=root)
    assert out.columns == ["seller_id", "seller_city", "seller_state", "seller_zip_code_prefix"]
    sellers = jobs.clean_sellers(spark, src)
    assert out.count() == 2 * sellers.count()
    assert out.where(F.col("seller_zip_code_prefix").isNull()).count() >= sellers.count()
    bad = sellers.withColumn("seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast("string"))
    with pytest.raises(TypeError):
        evolve_and_append(bad, "clean", "sellers_evolving", f"{root}/clean/sellers_evolving")
    assert spark.table("clean.sellers_evolving").count() == 2 * sellers.count()


def test_run_without_timestamp_uses_one_instant(spark):
    root = tempfile.mkdtemp(prefix="ordersmith-now-")
    issues = jobs.daily_run(spark, f"{data_root()}/sf0.001", output_root=root, as_of=None, run_ts=None).collect()
    assert len(issues) == 7
    summary = read_table(spark, root, "inconsistencies", "data_quality_summary_table").collect()
    assert len(summary) == 1 and all(r.job_run_timestamp == summary[0].job_run_timestamp for r in issues)
