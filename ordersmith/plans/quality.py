"""Referential and business-rule checks over the clean tables.

Orphan checks are anti joins that read only the parent's key column. Amounts
are summed and compared as exact decimals in cents, so a one-cent difference
is judged the same way on every run.
"""

from __future__ import annotations

from collections.abc import Iterable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith import config
from ordersmith.functions.money import cents, nan_to_null, to_money
from ordersmith.operators import differs, likely_matching, matching, orphans, reconcile, total_by
from ordersmith.schemas import ITEM_COLUMNS


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Clean orders with no clean line at all (a line with a NULL line number still counts)."""
    return orphans(orders, items, "order_id")


def items_without_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean lines whose order_id is NULL or matches no clean order."""
    return orphans(items, orders, "order_id")


def items_without_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines whose product_id is NULL or matches no clean product.

    Only product ids are held against the products; of the lines, those that likely have an unknown one are shuffled.
    """
    unknown = orphans(items.select("product_id").distinct(), products, "product_id")
    found, ids = likely_matching(items, unknown, "product_id"), unknown.select(F.col("product_id").alias("__unknown"))
    # Each id is there once. Spark would move a semi join before the search for likely lines.
    return found.join(ids, found["product_id"].eqNullSafe(ids["__unknown"])).select(*items.columns)


def payments_without_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean payments whose order_id matches no clean order."""
    return orphans(payments, orders, "order_id")


def item_totals_exact(items: DataFrame) -> DataFrame:
    """Amount due per order as an exact decimal: order_id, due."""
    return total_by(items, "order_id", "total_price", "due")


def payment_totals_exact(payments: DataFrame) -> DataFrame:
    """Amount paid per order as an exact decimal: order_id, paid."""
    return total_by(payments, "order_id", "payment_value", "paid")


def item_totals(items: DataFrame) -> DataFrame:
    """Amount due per order: exact sum of line totals in cents, as double.

    Lines with a NULL order_id form one group keyed NULL; a NULL line total is
    skipped. The sum is partial per map task before the shuffle, so a huge
    order costs no more than a small one.
    """
    exact = item_totals_exact(items)
    return exact.select("order_id", to_money("due").alias("calculated_total_oi"))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Amount paid per order: exact sum of clean payments in cents, as double."""
    exact = payment_totals_exact(payments)
    return exact.select("order_id", to_money("paid").alias("calculated_total_payments"))


def payment_mismatches(
    items: DataFrame,
    payments: DataFrame,
    tolerance: float = config.PAYMENT_TOLERANCE,
) -> DataFrame:
    """Orders whose amount due and amount paid differ by more than the tolerance.

    Both totals are per-order aggregates, hash-partitioned on order_id, so the
    join between them needs no further shuffle. Orders without lines or without
    payments are not listed; the orders table is not consulted.
    """
    mismatched = reconcile(item_totals_exact(items), payment_totals_exact(payments), "order_id", "due", "paid", tolerance)
    return mismatched.select(
        "order_id",
        to_money("due").alias("calculated_total_oi"),
        to_money("paid").alias("calculated_total_payments"),
        to_money("difference").alias("difference"),
    )


def delivered_unpaid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with status exactly 'delivered' and no clean payment."""
    delivered = orders.where(F.col("order_status") == F.lit(config.DELIVERED_STATUS))
    return orphans(delivered, payments, "order_id")


def cancelled_paid(
    orders: DataFrame,
    payments: DataFrame,
    statuses: Iterable[str] = config.CANCELLED_STATUSES,
) -> DataFrame:
    """Orders with a cancelled status and at least one clean payment, each once."""
    cancelled = orders.where(F.col("order_status").isin(list(statuses)))
    return matching(cancelled, payments, "order_id")


def items_with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines joined to their clean product rows; lines of unknown products drop out."""
    attrs = [c for c in products.columns if c != "product_id"]
    return items.join(products, "product_id", "inner").select(*ITEM_COLUMNS, *attrs)


def non_positive_prices(raw_items: DataFrame) -> DataFrame:
    """Raw lines whose price is a number <= 0 (NULL and NaN are not listed)."""
    return raw_items.where(F.col("price") <= 0)


# An order's milestones in the order in which they must happen.
MILESTONES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


def impossible_timelines(orders: DataFrame) -> DataFrame:
    """Orders with a milestone before one that must come first, neighbouring or not.

    Each milestone is held against the latest of all earlier ones, in which NULLs are passed over, so
    a delivery before the purchase is found even if nothing between them was recorded.
    """
    latest, wrong = F.col(MILESTONES[0]), F.lit(False)
    for name in MILESTONES[1:]:
        wrong = wrong | F.coalesce(F.col(name) < latest, F.lit(False))
        latest = F.greatest(latest, name)
    return orders.where(wrong)


def payment_mismatch_causes(items: DataFrame, payments: DataFrame, tolerance: float = config.PAYMENT_TOLERANCE) -> DataFrame:
    """The payment mismatches, and whether repeated lines or missing freight explain them.

    The amount due is counted in four ways at once, with lines that are equal in all columns grouped
    first. The first way that fits the amount paid is the cause; without one, the order was really
    paid wrongly.
    """
    lines = items.groupBy(*ITEM_COLUMNS).agg(F.count(F.lit(1)).alias("times"))
    listed, at_least = cents("total_price"), cents(F.coalesce("total_price", "price"))
    due = lines.groupBy("order_id").agg(
        F.sum(listed * F.col("times")).alias("due"),
        F.sum(listed).alias("repeated_lines"),
        F.sum(at_least * F.col("times")).alias("missing_freight"),
        F.sum(at_least).alias("both"),
    )
    found = reconcile(due, payment_totals_exact(payments), "order_id", "due", "paid", tolerance)
    cause, corrected = F.when(F.col("paid") < F.col("due"), "underpaid").otherwise("overpaid"), F.lit(None)
    for name in ("both", "missing_freight", "repeated_lines"):
        fits = ~differs(F.col(name), F.col("paid"), tolerance)
        cause, corrected = F.when(fits, name).otherwise(cause), F.when(fits, F.col(name)).otherwise(corrected)
    return found.select(
        "order_id",
        to_money("due").alias("calculated_total_oi"),
        to_money("paid").alias("calculated_total_payments"),
        cause.alias("cause"),
        to_money(corrected).alias("corrected_due"),
    )


# What can become of a raw order line before the line facts, in the order in which it is judged.
LINE_OUTCOMES = ("bad_price", "unknown_order", "unknown_product", "unknown_customer", "no_payment", "kept")


def lost_lines(raw_items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Every raw order line that does not reach the line facts, with the first reason as `outcome`.

    Lines are joined with one row per order that already knows whether its customer and a payment
    exist, so they are matched by order once.
    """
    known = lambda table, key, flag: table.select(key).distinct().withColumn(flag, F.lit(True))
    order = orders.select("order_id", "customer_id", F.lit(True).alias("has_order"))
    order = order.join(known(payments, "order_id", "has_payment"), "order_id", "left")
    order = order.join(known(customers, "customer_id", "has_customer"), "customer_id", "left").drop("customer_id")
    traced = raw_items.join(order, "order_id", "left").join(known(products, "product_id", "has_product"), "product_id", "left")
    outcome = F.when(~F.coalesce(nan_to_null("price") >= 0, F.lit(False)), "bad_price")
    for flag, reason in zip(("has_order", "has_product", "has_customer", "has_payment"), LINE_OUTCOMES[1:]):
        outcome = outcome.when(F.col(flag).isNull(), reason)
    return traced.select(*raw_items.columns, outcome.alias("outcome")).where("outcome IS NOT NULL")


def line_outcomes(raw_items: DataFrame, lost: DataFrame) -> DataFrame:
    """Lines and their value per outcome, each of `LINE_OUTCOMES` once; all that is not in `lost` was kept."""
    n, value = F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(cents("price")), F.lit(0)).alias("value")
    counted = lost.groupBy("outcome").agg(n, value)
    gone = counted.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("gone"), F.coalesce(F.sum("value"), F.lit(0)).alias("gone_value"))
    kept = raw_items.agg(n, value).join(gone).select(F.lit("kept").alias("outcome"), (F.col("lines") - F.col("gone")).alias("lines"), (F.col("value") - F.col("gone_value")).alias("value"))
    names = lost.sparkSession.createDataFrame([(name,) for name in LINE_OUTCOMES], "outcome string")
    each = names.join(counted.unionByName(kept), "outcome", "left")
    return each.select("outcome", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), to_money(F.coalesce("value", F.lit(0))).alias("item_value"))
