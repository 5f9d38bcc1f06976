"""Baskets, cohorts, timelines and the star schema, with expected rows worked out by hand.

All rows are made up for the tests.
"""

from datetime import date, datetime

from pyspark.sql import functions as F

from ordersmith import config, jobs
from ordersmith.plans import buying, quality, star
from ordersmith.schemas import CLEAN_ORDERS, RAW_SCHEMAS
from ordersmith.sources.catalog import register_raw_tables
from ordersmith.sources.csv_landing import write_csv_landing
from ordersmith.sources.raw import read_raw
from ordersmith.sources.tables import read_table
from tests.conftest import data_root


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_pairs_of_products(spark):
    lines = [("o1", "a"), ("o1", "a"), ("o1", "b"), ("o2", "b"), ("o2", "a"), ("o3", "c"), ("o4", "b"), ("o4", "c"), (None, "a"), (None, "c")]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    assert rows_of(buying.products_bought_together(items)) == [("a", "b", 2, 2, 3, 4 / 3), ("b", "c", 1, 3, 2, 4 / 6)]


def test_large_basket_keeps_every_pair(spark):
    items = spark.range(400).select(F.lit("o").alias("order_id"), F.col("id").cast("string").alias("product_id"))
    assert buying.products_bought_together(items).count() == 400 * 399 // 2


def test_cohorts(spark):
    def order(account, *month):
        return (f"{account}{month}", account, None, datetime(*month, 31) if month else None, None, None, None, None)

    orders = [order("c1", 2023, 1), order("c1", 2023, 1), order("c2", 2023, 3), order("c3", 2023, 1), order("c4", 2023, 3), order("c4"), order("gone", 2023, 1)]
    accounts = spark.createDataFrame([("c1", "p"), ("c2", "p"), ("c3", "q"), ("c4", "r"), ("c5", "s")], "customer_id string, customer_unique_id string")
    found = buying.cohort_retention(spark.createDataFrame(orders, CLEAN_ORDERS), accounts)
    assert rows_of(found) == [(date(2023, 1, 1), 0, 2, 2, 1.0), (date(2023, 1, 1), 2, 2, 1, 0.5), (date(2023, 3, 1), 0, 1, 1, 1.0)]


def test_timelines_pass_over_missing_milestones(spark):
    day = lambda n: None if n is None else datetime(2023, 5, n)
    times = {"fine": (1, 2, 3, 4), "equal": (1, 1, 1, 1), "early": (5, None, None, 4), "carrier": (1, 3, 2, 9), "late": (None, 7, None, 6), "none": (None,) * 4}
    orders = spark.createDataFrame([(name, "c", "x", *map(day, t), day(1)) for name, t in times.items()], CLEAN_ORDERS)
    assert {r["order_id"] for r in quality.impossible_timelines(orders).collect()} == {"early", "carrier", "late"}


def test_facts_join_their_dimensions_without_loss(spark, tmp_path):
    source = f"{data_root()}/odd"
    facts = jobs.sales_star_schema(spark, source, output_root=str(tmp_path))
    lines = jobs.clean_order_items(spark, source).count()
    assert facts.count() == lines > 0
    for name in ("product", "seller", "customer"):
        dimension = read_table(spark, str(tmp_path), config.CLEAN_ZONE, f"{name}_dimension")
        assert facts.join(dimension, f"{name}_id").count() == lines
        unknown = dimension.where(F.col(f"{name}_id") == star.UNKNOWN).collect()
        assert len(unknown) == 1 and set(unknown[0][1:]) == {None}


def test_reconciliation_run_leaves_the_same_tables(spark, tmp_path):
    source = f"{data_root()}/odd"
    first = rows_of(jobs.item_reconciliation_run(spark, source, str(tmp_path)))
    assert first == rows_of(jobs.item_reconciliation_run(spark, source, str(tmp_path)))
    expected = {"items_with_products": jobs.items_with_products, "non_positive_prices": jobs.non_positive_prices, "order_items": jobs.payment_mismatches_exact}
    assert {table: n for _, table, n in first} == {name: job(spark, source).count() for name, job in expected.items()}
    for zone, table, n in first:
        assert rows_of(read_table(spark, str(tmp_path), zone, table)) == rows_of(expected[table](spark, source))


def test_views_answer_sql(spark):
    source = f"{data_root()}/odd"
    counts = dict(rows_of(jobs.sql_views(spark, source)))
    expected = {
        "orders": jobs.clean_orders, "customers": jobs.clean_customers, "order_items": jobs.clean_order_items, "payments": jobs.clean_payments,
        "products": jobs.clean_products, "sellers": jobs.clean_sellers, "total_oi": jobs.item_totals, "total_p": jobs.payment_totals,
        "order_facts_table": jobs.order_facts, "order_line_item_facts_table": jobs.line_item_facts,
        "customer_summary_table": jobs.customer_summary, "product_performance_table": jobs.product_performance,
    }
    assert counts == {view: job(spark, source).count() for view, job in expected.items()}
    assert spark.sql("SELECT count(*) FROM orders o JOIN total_oi t ON t.order_id = o.order_id").first()[0] > 0


def test_jobs_write_their_tables(spark, tmp_path):
    """A job's table is replaced by its next run; reports are appended once per run."""
    source, root = f"{data_root()}/odd", str(tmp_path)
    for _ in range(2):
        checked = jobs.cancelled_paid(spark, source, output_root=root)
        summary = jobs.quality_summary(spark, source, output_root=root)
        log = jobs.issues_log(spark, source, output_root=root)
    jobs.quality_summary(spark, source, run_ts="2024-03-02 00:00:00", output_root=root)
    assert rows_of(read_table(spark, root, "inconsistencies", "cancelled_with_payments")) == rows_of(checked)
    assert read_table(spark, root, "inconsistencies", "data_quality_summary_table").count() == 2
    assert summary.count() == 1 and log.count() == 7 == read_table(spark, root, "inconsistencies", "issues_log_table").count()


def test_registered_csv_reads_as_landed(spark, tmp_path):
    rows = [("s1", 1, "two\nlines", "SP"), ("s2", 2, 'a "quoted", name\r\n', " sp"), ("s3", None, None, None)]
    path = write_csv_landing(spark.createDataFrame(rows, RAW_SCHEMAS["raw_sellers"]), f"{tmp_path}/raw_sellers")
    register_raw_tables(spark, {"raw_sellers": path}, fmt="csv", zone="landed")
    assert rows_of(spark.table("landed.raw_sellers")) == rows_of(read_raw(spark, path, "raw_sellers", "csv")) == rows
