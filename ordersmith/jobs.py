"""Runnable jobs: each takes a session and the folder holding the raw landings.

These are the entry points a scheduler or a notebook calls. Each reads the raw
tables under `source_dir` (Parquet files named `raw_<table>.parquet`), runs
the cleaners it needs and returns the job's result as a lazy DataFrame. Jobs
that write tables take an output root; without one they write under a fresh
folder of the session's shared checkpoint root.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import config
from ordersmith.inputs import Inputs
from ordersmith.plans import analytics, buying, cleaning, marts, pipeline, profiling, quality, ranking, reports, star
from ordersmith.sources.catalog import evolve_and_append, register_raw_tables as register_raw, register_views
from ordersmith.sources.csv_landing import write_csv_landing
from ordersmith.sources.raw import raw_path, read_raw
from ordersmith.schemas import RAW_SCHEMAS
from ordersmith.session import checkpoint_root, fresh_folder
from ordersmith.sources.tables import read_table, write_table


def written(zone: str, table: str, partition_by: tuple[str, ...] = (), cluster_by: tuple[str, ...] = ()):
    """Make a job write its rows as `<output_root>/<zone>/<table>`, replacing earlier output, and return them read back.

    Without an `output_root` the table goes to a fresh folder of the session's shared checkpoint root.
    """

    def of(job):
        @wraps(job)
        def run(spark: SparkSession, source_dir: str, *args, output_root: str | None = None, **options) -> DataFrame:
            rows = job(spark, source_dir, *args, **options)
            root = output_root or fresh_folder(spark, table)
            write_table(rows, root, zone, table, partition_by, register=output_root is not None, cluster_by=cluster_by)
            return read_table(spark, root, zone, table, schema=rows.schema).select(*rows.columns)

        return run

    return of


CLEAN, ISSUES = config.CLEAN_ZONE, config.ISSUES_ZONE


# ---------------------------------------------------------------- cleaners


@written(CLEAN, "orders")
def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw orders: named columns, parsed times, normalised status, one row per order."""
    return Inputs(spark, source_dir).orders


@written(CLEAN, "customers")
def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw customers: one row per person, normalised city and state, valid states only."""
    return Inputs(spark, source_dir).customers


def clean_customers_by_customer_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw customers keeping one row per account, so every account used by orders can survive."""
    return Inputs(spark, source_dir).customers_by_account


@written(CLEAN, "order_items")
def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw order lines: typed line number and shipping date, non-negative prices, line totals."""
    return Inputs(spark, source_dir).items


@written(CLEAN, "payments")
def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw payments: order and positive amount required, exact repeats removed."""
    return Inputs(spark, source_dir).payments


@written(CLEAN, "products")
def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw products: fixed column names, English category attached, package volume added."""
    return Inputs(spark, source_dir).products


@written(CLEAN, "sellers")
def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw sellers: id required, normalised city and state, one row per seller, valid states only."""
    return Inputs(spark, source_dir).sellers


def capped_cleaning_sample(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """Clean only the first n raw orders by a fixed order: a repeatable trial run."""
    return cleaning.capped_clean_orders(Inputs(spark, source_dir).raw_orders, n)


# ---------------------------------------------------------------- checks


@written(ISSUES, "orphaned_orders_oi")
def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception table: clean orders with no clean line at all."""
    i = Inputs(spark, source_dir)
    return quality.orders_without_items(i.orders, i.items)


@written(ISSUES, "orphaned_oi_orders")
def items_without_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception table: clean lines whose order is missing or unknown."""
    i = Inputs(spark, source_dir)
    return quality.items_without_order(i.items, i.orders)


@written(ISSUES, "orphaned_oi_products")
def items_without_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception table: clean lines whose product is not among clean products."""
    i = Inputs(spark, source_dir)
    return quality.items_without_product(i.items, i.products)


@written(ISSUES, "orphaned_payments_orders")
def payments_without_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception table: clean payments whose order is unknown."""
    i = Inputs(spark, source_dir)
    return quality.payments_without_order(i.payments, i.orders)


def item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount due per order: exact sum of its clean line totals."""
    return quality.item_totals(Inputs(spark, source_dir).items)


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount paid per order: exact sum of its clean payments."""
    return quality.payment_totals(Inputs(spark, source_dir).payments)


@written(ISSUES, "inconsistent_payments")
def payment_mismatches(
    spark: SparkSession, source_dir: str, tolerance: float = config.PAYMENT_TOLERANCE
) -> DataFrame:
    """Orders whose amount due and amount paid differ by more than the tolerance (one cent)."""
    i = Inputs(spark, source_dir)
    return quality.payment_mismatches(i.items, i.payments, tolerance)


def payment_mismatches_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose amount due and amount paid differ at all."""
    i = Inputs(spark, source_dir)
    return quality.payment_mismatches(i.items, i.payments, tolerance=0.0)


@written(ISSUES, "delivered_no_payments")
def delivered_unpaid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders that have no clean payment."""
    i = Inputs(spark, source_dir)
    return quality.delivered_unpaid(i.orders, i.payments)


@written(ISSUES, "cancelled_with_payments")
def cancelled_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with status 'cancelled' that have a clean payment."""
    i = Inputs(spark, source_dir)
    return quality.cancelled_paid(i.orders, i.payments, config.CANCELLED_STATUSES)


def cancelled_paid_any_spelling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled-but-paid orders, accepting both spellings of cancelled."""
    i = Inputs(spark, source_dir)
    return quality.cancelled_paid(i.orders, i.payments, config.CANCELLED_ANY_SPELLING)


def items_with_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines enriched with their clean product attributes; unknown products drop out."""
    i = Inputs(spark, source_dir)
    return quality.items_with_products(i.items, i.products)


@written(ISSUES, "non_positive_prices")
def non_positive_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejects: raw lines whose price is zero or negative."""
    return quality.non_positive_prices(Inputs(spark, source_dir).raw_order_items)


@written(ISSUES, "impossible_order_timelines")
def impossible_order_timelines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception table: clean orders with a milestone before one that must come first."""
    return quality.impossible_timelines(Inputs(spark, source_dir).orders)


# ---------------------------------------------------------------- marts


def _line_facts(i: Inputs, as_of: str | None = config.DEFAULT_AS_OF) -> DataFrame:
    return marts.line_item_facts(i.orders, i.customers, i.items, i.products, i.payments, as_of=as_of)


def _order_facts(i: Inputs, as_of: str | None, **kw) -> DataFrame:
    return marts.order_facts(i.orders, i.customers, i.items, i.payments, as_of=as_of, **kw)


@written(CLEAN, "order_facts_table", ("year", "month"), ("order_id",))
def order_facts(spark: SparkSession, source_dir: str, as_of: str | None = config.DEFAULT_AS_OF) -> DataFrame:
    """Order fact table: one row per paid order with customer, amounts, payment status, counts and delivery days."""
    return _order_facts(Inputs(spark, source_dir), as_of)


def order_facts_include_unpaid(
    spark: SparkSession, source_dir: str, as_of: str | None = config.DEFAULT_AS_OF
) -> DataFrame:
    """Order fact table that also keeps orders without a payment (status 'unpaid')."""
    return _order_facts(Inputs(spark, source_dir), as_of, include_unpaid=True)


@written(CLEAN, "order_facts_by_month_table", ("year", "month"), ("order_id",))
def order_facts_by_purchase_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact table stamped with each order's purchase year and month."""
    return _order_facts(Inputs(spark, source_dir), None, period="purchase")


@written(CLEAN, "order_line_item_facts_table", ("year", "month"), ("order_id", "product_id"))
def line_item_facts(spark: SparkSession, source_dir: str, as_of: str | None = config.DEFAULT_AS_OF) -> DataFrame:
    """Line fact table: one row per paid order, customer row and known product on its lines."""
    return _line_facts(Inputs(spark, source_dir), as_of)


@written(CLEAN, "customer_summary_table", ("customer_state",), ("customer_id",))
def customer_summary(spark: SparkSession, source_dir: str, as_of: str | None = config.DEFAULT_AS_OF) -> DataFrame:
    """Lifetime KPIs and a segment per customer of the order fact table."""
    facts = _order_facts(Inputs(spark, source_dir), as_of)
    return marts.customer_summary(facts, as_of=as_of)


def customer_summary_by_customer_id(
    spark: SparkSession, source_dir: str, as_of: str | None = config.DEFAULT_AS_OF
) -> DataFrame:
    """Customer KPIs over facts built with customers kept per account, so no account's orders are lost."""
    i = Inputs(spark, source_dir)
    facts = marts.order_facts(i.orders, i.customers_by_account, i.items, i.payments, as_of=as_of)
    return marts.customer_summary(facts, as_of=as_of)


@written(CLEAN, "product_performance_table")
def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product performance per product, English category and pair of whole-order totals."""
    return marts.product_performance(_line_facts(Inputs(spark, source_dir)), grain="order_totals")


def product_performance_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product performance with one row per product: value of the orders containing it."""
    return marts.product_performance(_line_facts(Inputs(spark, source_dir)), grain="product")


# ---------------------------------------------------------------- reports


def _summary(i: Inputs, run_ts: str | None) -> DataFrame:
    return reports.summary_in_one_pass(i.orders, i.customers, i.items, i.payments, i.products, run_ts)


def quality_summary(
    spark: SparkSession, source_dir: str, run_ts: str | None = config.DEFAULT_RUN_TS, output_root: str | None = None
) -> DataFrame:
    """One-row data quality summary, appended to the history of summaries once per run timestamp."""
    run_ts = pipeline.resolve_run_ts(spark, run_ts)
    root = output_root or fresh_folder(spark, pipeline.SUMMARY_TABLE)
    return pipeline.append_report(_summary(Inputs(spark, source_dir), run_ts), root, pipeline.SUMMARY_TABLE, run_ts)


def issues_log(
    spark: SparkSession, source_dir: str, run_ts: str | None = config.DEFAULT_RUN_TS, output_root: str | None = None
) -> DataFrame:
    """Seven-row issues log, one row per issue type, appended to the log table once per run timestamp."""
    run_ts = pipeline.resolve_run_ts(spark, run_ts)
    root = output_root or fresh_folder(spark, pipeline.ISSUES_TABLE)
    rows = reports.issues_log(_summary(Inputs(spark, source_dir), run_ts))
    return pipeline.append_report(rows, root, pipeline.ISSUES_TABLE, run_ts)


# ---------------------------------------------------------------- analytics


def monthly_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid orders, amounts due and paid per purchase month and customer state."""
    return analytics.monthly_revenue_by_state(_order_facts(Inputs(spark, source_dir), None, period="purchase"))


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, goods value and freight per English category and purchase month."""
    i = Inputs(spark, source_dir)
    return analytics.category_monthly_sales(i.items, i.orders, i.products)


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, goods value, freight and active period per clean seller."""
    i = Inputs(spark, source_dir)
    return analytics.seller_performance(i.sellers, i.items, i.orders)


def top_sellers_by_value(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k clean sellers with the highest goods value on clean lines."""
    i = Inputs(spark, source_dir)
    return analytics.top_sellers_by_value(i.sellers, i.items, k)


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k products with most lines in each English category."""
    i = Inputs(spark, source_dir)
    return analytics.top_products_per_category(i.items, i.products, k)


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, late deliveries and delivery days per customer state."""
    i = Inputs(spark, source_dir)
    return analytics.delivery_performance_by_state(i.orders, i.customers)


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders per purchase month and cleaned status."""
    return analytics.order_status_funnel(Inputs(spark, source_dir).orders)


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, orders, value and instalments per payment type."""
    return analytics.payment_type_mix(Inputs(spark, source_dir).payments)


def customer_status_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, lifetime value and orders per state and customer segment."""
    facts = _order_facts(Inputs(spark, source_dir), config.DEFAULT_AS_OF)
    return analytics.customer_status_by_state(marts.customer_summary(facts))


def repeat_purchase_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many people bought 0, 1, 2, ... times, over all accounts a person holds."""
    i = Inputs(spark, source_dir)
    return analytics.repeat_purchase_distribution(i.orders, i.customers_by_account)


def seller_state_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-state trade: lines, orders, value and sellers per seller state and customer state."""
    i = Inputs(spark, source_dir)
    return analytics.seller_state_mix(i.items, i.sellers, i.orders, i.customers)


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, late deliveries and mean delivery days per clean seller."""
    i = Inputs(spark, source_dir)
    return analytics.seller_delivery_performance(i.sellers, i.items, i.orders)


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers and persons reached by each product."""
    return analytics.approx_product_reach(_line_facts(Inputs(spark, source_dir)))


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per state."""
    return analytics.approx_delivery_quantiles(_order_facts(Inputs(spark, source_dir), config.DEFAULT_AS_OF))


def approx_monthly_active_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and estimated distinct persons per purchase month and state."""
    i = Inputs(spark, source_dir)
    return analytics.approx_monthly_active_persons(i.orders, i.customers_by_account)


def heavy_hitter_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers carrying at least one percent of all clean lines."""
    return analytics.heavy_hitter_sellers(Inputs(spark, source_dir).items)


def sampled_order_audit(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible random sample of order facts (with unpaid orders) for a manual audit."""
    return analytics.sampled_order_audit(order_facts_include_unpaid(spark, source_dir), fraction, seed)


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a share of goods value per English category and purchase month."""
    return buying.freight_share(category_monthly_sales(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products found in one order, with its lift over chance."""
    return buying.products_bought_together(Inputs(spark, source_dir).items)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the people who first bought in a month, how many bought again each month after it."""
    i = Inputs(spark, source_dir)
    return buying.cohort_retention(i.orders, i.customers_by_account)


def customer_rfm_scores(spark: SparkSession, source_dir: str, as_of: str | None = config.DEFAULT_AS_OF) -> DataFrame:
    """How recently, how often and for how much each person bought, scored from 1 to 5 against all buyers."""
    checkpoint_root(spark)
    i = Inputs(spark, source_dir)
    return ranking.customer_rfm_scores(marts.order_facts(i.orders, i.customers_by_account, i.items, i.payments, as_of=as_of), as_of)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products bring the first 80 percent of goods value, which the next 15 and which the rest."""
    return ranking.product_abc_classes(Inputs(spark, source_dir).items)


def payment_mismatch_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which payment mismatches come from repeated lines or missing freight, and which orders were paid wrongly."""
    i = Inputs(spark, source_dir)
    return quality.payment_mismatch_causes(i.items, i.payments)


def lines_lost_before_marts(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write every raw order line that misses the line facts with its reason; return lines and value per outcome."""
    root = output_root or fresh_folder(spark, "lost-lines")
    i = Inputs(spark, source_dir)
    lost = quality.lost_lines(i.raw_order_items, i.orders, i.products, i.customers, i.payments)
    tables = pipeline.write_all({"lost_order_lines": (lost, ISSUES, (), ())}, root)
    return quality.line_outcomes(i.raw_order_items, tables["lost_order_lines"])


# ---------------------------------------------------------------- profiling


def _raw_all(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    i = Inputs(spark, source_dir)
    return {t: i.raw(t) for t in RAW_SCHEMAS}


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, exact distinct values and empty strings of every raw column."""
    return profiling.raw_column_profile(_raw_all(spark, source_dir))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of every raw column."""
    return profiling.approx_column_profile(_raw_all(spark, source_dir))


def status_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw status spelling, its cleaned form, its count and whether it is a known status."""
    return profiling.status_vocabulary(Inputs(spark, source_dir).raw_orders)


def invalid_state_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw state spellings of customers and sellers that fail validation after normalising."""
    i = Inputs(spark, source_dir)
    return profiling.invalid_state_codes(i.raw_customers, i.raw_sellers)


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """City names that still have several spellings after cleaning."""
    i = Inputs(spark, source_dir)
    return profiling.city_spelling_variants(i.customers, i.sellers)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys on several raw rows, telling exact repeats from conflicting versions."""
    return profiling.duplicate_key_report(_raw_all(spark, source_dir))


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dangling key of the four orphan checks with its number of affected rows."""
    i = Inputs(spark, source_dir)
    return profiling.orphan_report(
        quality.orders_without_items(i.orders, i.items),
        quality.items_without_order(i.items, i.orders),
        quality.items_without_product(i.items, i.products),
        quality.payments_without_order(i.payments, i.orders),
    )


def orders_lost_to_customer_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders whose account is missing from clean customers, with the cause."""
    i = Inputs(spark, source_dir)
    return profiling.orders_lost_to_customer_dedup(i.orders, i.customers, i.raw_customers)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories without an English name, with the products and lines they push out."""
    i = Inputs(spark, source_dir)
    return profiling.untranslated_categories(i.raw_products, i.raw_category_translation, i.items)


def cleaning_reject_counts(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write each raw table's rejected rows with their reason, then count them per reason.

    The counts are read back from the written quarantine tables, so they
    describe exactly what was written.
    """
    root = output_root or fresh_folder(spark, "quarantine")
    quarantined = profiling.quarantine(_raw_all(spark, source_dir))

    def write(table: str) -> DataFrame:
        write_table(quarantined[table], root, "quarantine", table)
        return read_table(spark, root, "quarantine", table)

    with ThreadPoolExecutor(max_workers=len(quarantined)) as pool:
        written = dict(zip(quarantined, pool.map(write, quarantined)))
    return profiling.reject_counts(written)


# ---------------------------------------------------------------- whole runs


def business_transformations_run(
    spark: SparkSession,
    source_dir: str,
    output_root: str | None = None,
    as_of: str | None = config.DEFAULT_AS_OF,
    run_ts: str | None = config.DEFAULT_RUN_TS,
) -> DataFrame:
    """Clean the raw landings into the clean zone, then run the business stage on them."""
    root = output_root or fresh_folder(spark, "business-run")
    clean = pipeline.run_cleaning(spark, source_dir, root)
    return pipeline.business_stage(spark, root, as_of, run_ts, clean=clean)


def daily_run(
    spark: SparkSession,
    source_dir: str,
    output_root: str | None = None,
    as_of: str | None = config.DEFAULT_AS_OF,
    run_ts: str | None = config.DEFAULT_RUN_TS,
) -> DataFrame:
    """The whole daily run: six cleaners, then the business stage; returns this run's issues log."""
    root = output_root or fresh_folder(spark, "daily-run")
    return pipeline.daily_run(spark, source_dir, root, as_of, run_ts)


def _counted(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One row per table with its number of rows, in a single query."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(key).alias(name), "rows") for key, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def item_reconciliation_run(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the lines with their products, the rejected prices and the strict reconciliation; count each table read back."""
    root = output_root or fresh_folder(spark, "item-reconciliation")
    i = Inputs(spark, source_dir)
    tables = {
        "items_with_products": (quality.items_with_products(i.items, i.products), CLEAN, (), ()),
        "non_positive_prices": (quality.non_positive_prices(i.raw_order_items), ISSUES, (), ()),
        "order_items": (quality.payment_mismatches(i.items, i.payments, tolerance=0.0), ISSUES, (), ()),
    }
    counts = _counted(pipeline.write_all(tables, root), "table_name")
    return counts.select(F.when(F.col("table_name") == "items_with_products", CLEAN).otherwise(ISSUES).alias("zone"), "table_name", "rows")


def sales_star_schema(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write every clean line as a fact with its product, seller and customer dimensions; return the facts."""
    root = output_root or fresh_folder(spark, "star-schema")
    i = Inputs(spark, source_dir)
    tables = {
        "sales_facts": star.sales_facts(i.items, i.orders, i.customers_by_account, i.products, i.sellers),
        "product_dimension": star.dimension(i.products, "product_id"),
        "seller_dimension": star.dimension(i.sellers, "seller_id"),
        "customer_dimension": star.dimension(i.customers_by_account, "customer_id"),
    }
    return pipeline.write_all({name: (df, CLEAN, (), ()) for name, df in tables.items()}, root)["sales_facts"]


def sql_views(
    spark: SparkSession, source_dir: str, output_root: str | None = None, as_of: str | None = config.DEFAULT_AS_OF
) -> DataFrame:
    """Open the clean tables, order totals and marts to SQL as twelve views of the session; count each one's rows.

    The clean tables are written once, and the views read them from there.
    """
    clean = pipeline.run_cleaning(spark, source_dir, output_root or fresh_folder(spark, "sql-views"))
    orders, customers, items, payments = (clean[t] for t in ("orders", "customers", "order_items", "payments"))
    facts = marts.order_facts(orders, customers, items, payments, as_of=as_of)
    lines = marts.line_item_facts(orders, customers, items, clean["products"], payments, as_of=as_of)
    views = clean | {
        "total_oi": quality.item_totals(items),
        "total_p": quality.payment_totals(payments),
        "order_facts_table": facts,
        "order_line_item_facts_table": lines,
        "customer_summary_table": marts.customer_summary(facts, as_of=as_of),
        "product_performance_table": marts.product_performance(lines),
    }
    register_views(views)
    return _counted({name: spark.table(name) for name in views}, "view_name")


class RunStopped(RuntimeError):
    """Raised by a progress hook to stop a run part-way."""


def rerun_after_stop(
    spark: SparkSession,
    source_dir: str,
    stop_after_tables: int = 10,
    output_root: str | None = None,
    as_of: str | None = config.DEFAULT_AS_OF,
    run_ts: str | None = config.DEFAULT_RUN_TS,
) -> DataFrame:
    """Stop a daily run after some tables were written, run it again, and count every output table."""
    root = output_root or fresh_folder(spark, "rerun")
    written = []

    def stop_part_way(zone: str, table: str) -> None:
        written.append((zone, table))
        if len(written) >= stop_after_tables:
            raise RunStopped(f"stopped after writing {zone}.{table}")

    try:
        pipeline.daily_run(spark, source_dir, root, as_of, run_ts, progress=stop_part_way)
    except RunStopped:
        pass
    pipeline.daily_run(spark, source_dir, root, as_of, run_ts)
    return pipeline.output_row_counts(spark, root)


def quality_history(
    spark: SparkSession,
    source_dir: str,
    output_root: str | None = None,
    days: tuple[str, ...] = ("2024-03-01", "2024-03-02"),
) -> DataFrame:
    """Run the business stage once per day on the same clean tables; return the summary history."""
    root = output_root or fresh_folder(spark, "history")
    clean = pipeline.run_cleaning(spark, source_dir, root)
    for day in days:
        pipeline.business_stage(spark, root, as_of=day, run_ts=f"{day} 00:00:00", clean=clean)
    return read_table(spark, root, config.ISSUES_ZONE, pipeline.SUMMARY_TABLE).select(*reports.SUMMARY_COLUMNS, "job_run_timestamp")


# ---------------------------------------------------------------- sources and catalog


def raw_csv_ingest(spark: SparkSession, source_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land the seven raw tables as CSV folders, read them back with declared schemas and register them.

    Returns the number of rows read back per table.
    """
    root = landing_root or fresh_folder(spark, "csv-landing")
    inputs = Inputs(spark, source_dir)
    with ThreadPoolExecutor(max_workers=len(RAW_SCHEMAS)) as pool:
        paths = dict(
            zip(RAW_SCHEMAS, pool.map(lambda t: write_csv_landing(inputs.raw(t), f"{root}/{t}"), RAW_SCHEMAS))
        )
    counts = [
        read_raw(spark, path, table, fmt="csv", header=True)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "rows")
        for table, path in paths.items()
    ]
    register_raw(spark, paths, fmt="csv", zone=config.RAW_ZONE)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def register_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register every raw landing of source_dir in the raw zone; list each column and its type."""
    paths = {t: raw_path(source_dir, t) for t in RAW_SCHEMAS}
    return register_raw(spark, paths, fmt="parquet", zone=config.RAW_ZONE)


def evolve_schema_on_write(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write clean sellers without their zip column, then append them with it, evolving the catalog entry."""
    root = output_root or fresh_folder(spark, "evolve")
    sellers = Inputs(spark, source_dir).sellers
    batch_a = sellers.select("seller_id", "seller_city", "seller_state")
    name = "sellers_evolving"
    path = write_table(batch_a, root, config.CLEAN_ZONE, name)
    evolve_and_append(sellers, config.CLEAN_ZONE, name, path)
    return spark.table(f"{config.CLEAN_ZONE}.{name}")


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows that arrived after a newer purchase, with how late they were."""
    from ordersmith.schemas import RAW_ORDERS
    from ordersmith.streaming.lateness import late_order_arrivals as late

    return late(spark.read.schema(RAW_ORDERS).parquet(raw_path(source_dir, "raw_orders")))
