"""Per-run quality reports: a one-row summary and a seven-row issues log.

Counts are computed by Spark as one-row aggregates and combined with a pivot,
so no count passes through Python and an empty input still gives one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith import config
from ordersmith.functions.money import cents
from ordersmith.operators import differs, orphans
from ordersmith.plans.marts import payment_status

SUMMARY_COLUMNS = [
    "total_orders_processed",
    "total_order_items_processed",
    "total_payments_processed",
    "orphaned_orders_count",
    "orphaned_order_items_count",
    "invalid_product_references_count",
    "orphaned_payments_count",
    "payment_mismatch_count",
    "unpaid_orders_count",
    "overpaid_orders_count",
    "underpaid_orders_count",
    "delivered_but_unpaid_count",
    "cancelled_but_paid_count",
]

# Issue type, the summary column it reads, and its description in the log.
ISSUES = [
    ("orphaned_orders", "orphaned_orders_count", "Clean orders that have no order line."),
    ("orphaned_order_items", "orphaned_order_items_count", "Order lines whose order is missing or unknown."),
    (
        "invalid_product_references",
        "invalid_product_references_count",
        "Order lines whose product is missing from the clean products.",
    ),
    ("orphaned_payments", "orphaned_payments_count", "Payments whose order is unknown."),
    (
        "payment_mismatches",
        "payment_mismatch_count",
        "Orders whose amount paid differs from the amount due by more than one cent.",
    ),
    ("delivered_but_unpaid", "delivered_but_unpaid_count", "Delivered orders without any payment."),
    ("cancelled_but_paid", "cancelled_but_paid_count", "Cancelled orders that have a payment."),
]


def run_timestamp(run_ts: str | None = config.DEFAULT_RUN_TS):
    """The run's timestamp as a column (the current time when None)."""
    return F.lit(run_ts).cast("timestamp") if run_ts else F.current_timestamp()


def row_count(df: DataFrame, metric: str) -> DataFrame:
    """One row (metric, n) with the row count of df."""
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(metric).alias("metric"), "n")


def status_counts(order_facts_df: DataFrame) -> list[DataFrame]:
    """Counts of unpaid, overpaid and underpaid orders from one pass over the fact table."""
    counts = order_facts_df.agg(
        F.count_if(F.col("payment_status") == "unpaid").alias("unpaid_orders_count"),
        F.count_if(F.col("payment_status") == "overpaid").alias("overpaid_orders_count"),
        F.count_if(F.col("payment_status") == "underpaid").alias("underpaid_orders_count"),
    )
    return [
        counts.select(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("n"))
        for c in ("unpaid_orders_count", "overpaid_orders_count", "underpaid_orders_count")
    ]


def quality_summary(
    counted: dict[str, DataFrame],
    order_facts_df: DataFrame,
    run_ts: str | None = config.DEFAULT_RUN_TS,
) -> DataFrame:
    """One row: the row counts of the given tables, the payment status counts and the run time.

    `counted` maps each summary column other than the three status counts to
    the table whose rows it counts.
    """
    parts = [row_count(df, metric) for metric, df in counted.items()] + status_counts(order_facts_df)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    wide = stacked.groupBy().pivot("metric", SUMMARY_COLUMNS).agg(F.first("n"))
    return wide.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS],
        run_timestamp(run_ts).alias("job_run_timestamp"),
    )


def issues_log(summary: DataFrame) -> DataFrame:
    """Seven rows per summary row: issue type, description, count and run time; zeros kept."""
    entries = F.array(
        *[
            F.struct(
                F.lit(kind).alias("issue_type"),
                F.lit(text).alias("issue_description"),
                F.col(col).cast("bigint").alias("count"),
            )
            for kind, col, text in ISSUES
        ]
    )
    return summary.select(F.inline(entries), "job_run_timestamp")


def summary_in_one_pass(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    run_ts: str | None = config.DEFAULT_RUN_TS,
) -> DataFrame:
    """The quality summary straight from the clean tables, from one row per order id.

    Lines and payments are summed per order and meet their order in full joins on the same
    partitioning; every count but one is then a condition on that row. Only the lines of unknown
    products need the lines once more, counted per product.
    """
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(cents("total_price")).alias("due"))
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum(cents("payment_value")).alias("paid"))
    named = orders.select("order_id", "customer_id", "order_status", F.lit(True).alias("known"))
    per_customer = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("persons"))
    rows = named.join(lines, "order_id", "full").join(paid, "order_id", "full").join(per_customer, "customer_id", "left")
    known = F.col("known").isNotNull()
    has_lines, has_payments = F.col("lines").isNotNull(), F.col("payments").isNotNull()
    # Facts exist for known orders with lines, payments and a customer, once per row of that customer.
    facts = F.when(known & has_lines & has_payments, F.col("persons"))
    status = payment_status(F.col("due"), F.col("paid"))
    counts = {
        "total_orders_processed": F.count_if(known),
        "total_order_items_processed": F.sum("lines"),
        "total_payments_processed": F.sum("payments"),
        "orphaned_orders_count": F.count_if(known & ~has_lines),
        "orphaned_order_items_count": F.sum(F.when(~known, F.col("lines"))),
        "orphaned_payments_count": F.sum(F.when(~known, F.col("payments"))),
        "payment_mismatch_count": F.count_if(F.col("order_id").isNotNull() & differs(F.col("due"), F.col("paid"), config.PAYMENT_TOLERANCE)),
        **{f"{s}_orders_count": F.sum(F.when(status == s, facts)) for s in ("unpaid", "overpaid", "underpaid")},
        "delivered_but_unpaid_count": F.count_if((F.col("order_status") == config.DELIVERED_STATUS) & ~has_payments),
        "cancelled_but_paid_count": F.count_if(F.col("order_status").isin(*config.CANCELLED_STATUSES) & has_payments),
    }
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    invalid = orphans(per_product, products, "product_id").select(F.sum("n")).scalar()
    summed = rows.agg(*[c.alias(name) for name, c in counts.items()]).withColumn("invalid_product_references_count", invalid)
    return summed.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS],
        run_timestamp(run_ts).alias("job_run_timestamp"),
    )
