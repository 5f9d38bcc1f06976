"""The daily run: six cleaners, then the business stage, raw landings to nineteen tables.

Every stage writes whole tables and the next stage reads them back, so a long
lineage is cut at each table and a lost executor only recomputes from the
last written table. Tables are overwritten as a whole (a rerun after a stop
replaces partial output); the two report tables are appended once per run
timestamp, so a rerun never duplicates a run's report rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ordersmith import config
from ordersmith.inputs import Inputs
from ordersmith.plans import cleaning, marts, quality, reports
from ordersmith.schemas import (
    CLEAN_CUSTOMERS,
    CLEAN_ORDER_ITEMS,
    CLEAN_ORDERS,
    CLEAN_PAYMENTS,
    CLEAN_PRODUCTS,
    CLEAN_SELLERS,
)
from ordersmith.session import checkpoint_root
from ordersmith.sources.tables import read_table, table_path, write_table

CLEAN, ISSUES = config.CLEAN_ZONE, config.ISSUES_ZONE

CLEAN_SCHEMAS = {
    "orders": CLEAN_ORDERS,
    "customers": CLEAN_CUSTOMERS,
    "order_items": CLEAN_ORDER_ITEMS,
    "payments": CLEAN_PAYMENTS,
    "products": CLEAN_PRODUCTS,
    "sellers": CLEAN_SELLERS,
}

# Clean tables that are stored by order_id.
BY_ORDER = ("orders", "order_items", "payments")

EXCEPTION_TABLES = (
    "orphaned_orders_oi",
    "orphaned_oi_orders",
    "orphaned_oi_products",
    "orphaned_payments_orders",
    "inconsistent_payments",
    "delivered_no_payments",
    "cancelled_with_payments",
)

MART_TABLES = (
    "order_facts_table",
    "order_line_item_facts_table",
    "customer_summary_table",
    "product_performance_table",
)

SUMMARY_TABLE = "data_quality_summary_table"
ISSUES_TABLE = "issues_log_table"

# (zone, table) of all nineteen outputs, in the order a run writes them.
ALL_OUTPUTS = (
    [(CLEAN, t) for t in CLEAN_SCHEMAS]
    + [(ISSUES, t) for t in EXCEPTION_TABLES]
    + [(CLEAN, t) for t in MART_TABLES]
    + [(ISSUES, SUMMARY_TABLE), (ISSUES, ISSUES_TABLE)]
)

Progress = Callable[[str, str], None]


def _noop(zone: str, table: str) -> None:
    return None


def _write(
    df: DataFrame, root: str, zone: str, name: str, progress: Progress, partition_by=(), cluster_by=(), bucket_by=None
) -> DataFrame:
    """Overwrite a table, report it, and return it read back from storage (lineage cut)."""
    write_table(df, root, zone, name, partition_by=partition_by, cluster_by=cluster_by, bucket_by=bucket_by)
    back = df.sparkSession.table(f"{zone}.{name}") if bucket_by else read_table(df.sparkSession, root, zone, name, schema=df.schema)
    progress(zone, name)
    return back.select(*df.columns)


# Independent tables of one stage are written by concurrent Spark jobs, so
# small jobs overlap instead of queueing; the scheduler shares the executors.
PARALLEL_WRITES = 8


def write_all(specs: dict[str, tuple], root: str, progress: Progress = _noop) -> dict[str, DataFrame]:
    """Write several independent tables at once: name -> (df, zone, partition_by, cluster_by[, bucket_by])."""
    with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, len(specs))) as pool:
        futures = {
            name: pool.submit(_write, df, root, zone, name, progress, *layout)
            for name, (df, zone, *layout) in specs.items()
        }
        return {name: f.result() for name, f in futures.items()}


def run_cleaning(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    raw_format: str = "parquet",
    progress: Progress = _noop,
) -> dict[str, DataFrame]:
    """Run the six cleaners and write their tables to the clean zone; returns them read back.

    Orders, lines and payments are stored by order_id: whatever joins or groups them by order needs no shuffle.
    """
    i = Inputs(spark, raw_root, raw_format)
    cleaned = {
        "orders": i.orders,
        "customers": i.customers,
        "order_items": i.items,
        "payments": cleaning.clean_payments(i.raw_order_payments.repartition("order_id")),
        "products": i.products,
        "sellers": i.sellers,
    }
    specs = {name: (df, CLEAN, (), (), "order_id" if name in BY_ORDER else None) for name, df in cleaned.items()}
    return write_all(specs, out_root, progress)


def read_clean(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The clean tables of a root, read with their declared schemas."""
    return {n: read_table(spark, root, CLEAN, n, schema=s) for n, s in CLEAN_SCHEMAS.items()}


def _existing(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    try:
        return read_table(spark, root, ISSUES, name, schema=schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _append_once(rows: DataFrame, root: str, name: str, progress: Progress) -> None:
    """Append the rows of runs not yet in the table (keyed by job_run_timestamp)."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    seen = _existing(spark, root, name, rows.schema).select("job_run_timestamp").distinct()
    fresh = rows.join(seen, "job_run_timestamp", "left_anti").select(*rows.columns)
    # Materialise in the shared checkpoint folder before appending: the rows
    # were decided against the table's current content, which the append changes.
    fresh = fresh.checkpoint(eager=True)
    write_table(fresh, root, ISSUES, name, mode="append")
    progress(ISSUES, name)


def append_report(rows: DataFrame, root: str, name: str, run_ts: str) -> DataFrame:
    """Append a run's report rows to their history table, unless it has them already, and return them read back."""
    _append_once(rows, root, name, _noop)
    history = read_table(rows.sparkSession, root, ISSUES, name, schema=rows.schema)
    return history.where(F.col("job_run_timestamp") == reports.run_timestamp(run_ts)).select(*rows.columns)


def business_stage(
    spark: SparkSession,
    root: str,
    as_of: str | None = config.DEFAULT_AS_OF,
    run_ts: str | None = config.DEFAULT_RUN_TS,
    progress: Progress = _noop,
    clean: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Checks, marts and reports over the clean tables of `root`.

    Writes seven exception tables and four marts (overwrite) and appends one
    summary row and seven issue rows for `run_ts`. Returns this run's summary
    row, whose counts are taken from the written tables.
    """
    run_ts = resolve_run_ts(spark, run_ts)
    c = clean or read_clean(spark, root)
    orders, customers, items, payments, products = (
        c["orders"], c["customers"], c["order_items"], c["payments"], c["products"]
    )
    checks = {
        "orphaned_orders_oi": quality.orders_without_items(orders, items),
        "orphaned_oi_orders": quality.items_without_order(items, orders),
        "orphaned_oi_products": quality.items_without_product(items, products),
        "orphaned_payments_orders": quality.payments_without_order(payments, orders),
        "inconsistent_payments": quality.payment_mismatches(items, payments),
        "delivered_no_payments": quality.delivered_unpaid(orders, payments),
        "cancelled_with_payments": quality.cancelled_paid(orders, payments),
    }
    written = write_all({name: (df, ISSUES, (), ()) for name, df in checks.items()}, root, progress)
    # Each table is stored by the key that the next one needs, so none is shuffled again just to be written or read.
    period = ("year", "month")
    order_facts = marts.order_facts(orders, customers, items, payments, as_of=as_of, by_order=True)
    facts = _write(order_facts, root, CLEAN, "order_facts_table", progress, period, (), "order_id")
    by_customer = facts.repartitionByRange("customer_state", "customer_id")
    lines = write_all(
        {
            "order_line_item_facts_table": (marts.line_facts_of_orders(facts, items, products), CLEAN, period, (), "product_id"),
            "customer_summary_table": (marts.customer_summary(by_customer, as_of=as_of), CLEAN, ("customer_state",), ()),
        },
        root,
        progress,
    )["order_line_item_facts_table"]
    _write(marts.product_performance(lines), root, CLEAN, "product_performance_table", progress)

    counted = {
        "total_orders_processed": orders,
        "total_order_items_processed": items,
        "total_payments_processed": payments,
        "orphaned_orders_count": written["orphaned_orders_oi"],
        "orphaned_order_items_count": written["orphaned_oi_orders"],
        "invalid_product_references_count": written["orphaned_oi_products"],
        "orphaned_payments_count": written["orphaned_payments_orders"],
        "payment_mismatch_count": written["inconsistent_payments"],
        "delivered_but_unpaid_count": written["delivered_no_payments"],
        "cancelled_but_paid_count": written["cancelled_with_payments"],
    }
    summary = reports.quality_summary(counted, facts, run_ts)
    _append_once(summary, root, SUMMARY_TABLE, progress)
    history = read_table(spark, root, ISSUES, SUMMARY_TABLE, schema=summary.schema)
    this_run = history.where(F.col("job_run_timestamp") == reports.run_timestamp(run_ts))
    _append_once(reports.issues_log(this_run), root, ISSUES_TABLE, progress)
    return this_run


def resolve_run_ts(spark: SparkSession, run_ts: str | None) -> str:
    """The run's timestamp as text: the given one, or now in the session time zone.

    Resolved once per run, so the summary row, the issue rows and the lookup
    of this run's rows all carry the same instant.
    """
    if run_ts:
        return run_ts
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return datetime.now(ZoneInfo(zone)).strftime("%Y-%m-%d %H:%M:%S")


def issues_of_run(spark: SparkSession, root: str, run_ts: str | None) -> DataFrame:
    log = read_table(spark, root, ISSUES, ISSUES_TABLE)
    return log.where(F.col("job_run_timestamp") == reports.run_timestamp(run_ts)).select(
        "issue_type", "issue_description", "count", "job_run_timestamp"
    )


def daily_run(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    as_of: str | None = config.DEFAULT_AS_OF,
    run_ts: str | None = config.DEFAULT_RUN_TS,
    raw_format: str = "parquet",
    progress: Progress = _noop,
) -> DataFrame:
    """Six cleaners, then the business stage; returns this run's issues log rows.

    If any cleaner fails, the exception propagates before anything derived is
    written or any report row is appended.
    """
    run_ts = resolve_run_ts(spark, run_ts)
    clean = run_cleaning(spark, raw_root, out_root, raw_format, progress)
    business_stage(spark, out_root, as_of, run_ts, progress, clean=clean)
    return issues_of_run(spark, out_root, run_ts)


def output_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the nineteen output tables (one aggregate per table, combined by union)."""
    parts = [
        read_table(spark, root, zone, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for zone, name in ALL_OUTPUTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def output_path(root: str, zone: str, name: str) -> str:
    return table_path(root, zone, name)
