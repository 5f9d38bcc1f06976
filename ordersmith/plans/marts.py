"""Fact tables and KPI marts built from the clean tables.

The order fact table pre-aggregates lines and payments per order before any
join, so each join is one row per order; all three per-order inputs share the
order_id hash partitioning and join without re-shuffling. Customers are joined
last, on customer_id.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith import config
from ordersmith.functions.money import cents, to_money
from ordersmith.functions.time import day_diff
from ordersmith.plans.quality import payment_totals_exact

ORDER_CUSTOMER_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
]

ORDER_FACT_COLUMNS = ORDER_CUSTOMER_COLUMNS + [
    "order_calculated_total",
    "order_paid_total",
    "payment_status",
    "total_items_count",
    "unique_products_count",
    "days_to_delivery",
    "year",
    "month",
]


def payment_status(due: Column, paid: Column, tolerance: float = config.PAYMENT_TOLERANCE) -> Column:
    """Classify an order's payment, first match wins, exact in cents.

    'unpaid' when nothing was paid; 'fully_paid' within the tolerance;
    'underpaid' / 'overpaid' beyond it; NULL when the amount due is unknown.
    """
    tol = F.lit(Decimal(str(tolerance))).cast("decimal(18,2)")
    return (
        F.when(paid.isNull() | (paid == 0), F.lit("unpaid"))
        .when(F.abs(due - paid) <= tol, F.lit("fully_paid"))
        .when(paid < due - tol, F.lit("underpaid"))
        .when(paid > due + tol, F.lit("overpaid"))
    )


def _period(as_of: str | None, period: str) -> dict[str, Column]:
    if period == "purchase":
        ts = F.col("order_purchase_timestamp")
        return {"year": F.year(ts), "month": F.month(ts)}
    if period != "run":
        raise ValueError("period is 'run' or 'purchase'")
    day = F.lit(as_of).cast("date") if as_of else F.current_date()
    return {"year": F.year(day), "month": F.month(day)}


def order_product_lines(items: DataFrame, by_order: bool = False) -> DataFrame:
    """Lines summed per (order, product): exact amount due and lines with a line number.

    Lines are hash-partitioned by order_id once; this roll-up, the per-order
    roll-up below and every join on order_id then reuse that partitioning,
    so the line table is shuffled a single time for a whole fact table. Lines
    stored by order_id (`by_order`) are not shuffled at all.
    """
    return (
        (items if by_order else items.repartition("order_id"))
        .groupBy("order_id", "product_id")
        .agg(F.sum(cents("total_price")).alias("due"), F.count("order_item_id").alias("n_items"))
    )


def order_line_summary(items: DataFrame, by_order: bool = False) -> DataFrame:
    """Per order: exact amount due, lines with a line number, distinct (non-NULL) products."""
    return order_product_lines(items, by_order).groupBy("order_id").agg(
        F.sum("due").alias("due"),
        F.sum("n_items").cast("bigint").alias("total_items_count"),
        F.count("product_id").alias("unique_products_count"),
    )


def _order_fact_core(
    orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    include_unpaid: bool,
    by_order: bool = False,
) -> DataFrame:
    """Clean orders with their rows of `lines` (amount `due` and more, by order_id), payments and customers.

    With `by_order`, the customers come to the orders, so that the rows stay where their order is stored.
    """
    paid = payment_totals_exact(payments)
    core = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ).join(lines, "order_id", "inner")
    core = core.join(paid, "order_id", "left" if include_unpaid else "inner")
    cust = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    if by_order:
        return core.join(orders.select("order_id", "customer_id").join(cust, "customer_id").drop("customer_id"), "order_id")
    return core.join(cust, "customer_id", "inner")


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    as_of: str | None = config.DEFAULT_AS_OF,
    include_unpaid: bool = False,
    period: str = "run",
    tolerance: float = config.PAYMENT_TOLERANCE,
    by_order: bool = False,
) -> DataFrame:
    """One row per clean order and clean customer row, for orders with lines (and a payment).

    include_unpaid=True keeps orders without a payment (paid NULL, 'unpaid').
    period='run' stamps year and month of the reporting date; 'purchase' uses
    the order's own purchase month. by_order=True suits orders, lines and
    payments that are stored by order_id: none of them is shuffled.
    """
    core = _order_fact_core(orders, customers, order_line_summary(items, by_order), payments, include_unpaid, by_order)
    return core.select(
        *ORDER_CUSTOMER_COLUMNS,
        to_money("due").alias("order_calculated_total"),
        to_money("paid").alias("order_paid_total"),
        payment_status(F.col("due"), F.col("paid"), tolerance).alias("payment_status"),
        "total_items_count",
        "unique_products_count",
        day_diff("order_delivered_customer_date", "order_purchase_timestamp").alias("days_to_delivery"),
        *[c.alias(n) for n, c in _period(as_of, period).items()],
    )


def line_item_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    as_of: str | None = config.DEFAULT_AS_OF,
) -> DataFrame:
    """One row per paid order, its customer row and each clean product on its lines.

    Lines are first reduced to distinct (order, product) pairs, so repeated
    units of a product give one row; lines of unknown products give none but
    still count in the order's total.
    """
    # An order's total is a window over its products: lines are scanned and shuffled once.
    pairs = order_product_lines(items).select(
        "order_id", "product_id", F.sum("due").over(Window.partitionBy("order_id")).alias("due")
    )
    core = _order_fact_core(orders, customers, pairs, payments, include_unpaid=False)
    prods = products.select("product_id", "product_category_name", "product_category_name_english").distinct()
    return core.join(prods, "product_id", "inner").select(
        *ORDER_CUSTOMER_COLUMNS,
        "product_id",
        "product_category_name",
        "product_category_name_english",
        to_money("due").alias("order_calculated_total"),
        to_money("paid").alias("order_paid_total"),
        *[c.alias(n) for n, c in _period(as_of, "run").items()],
    )


def line_facts_of_orders(order_facts_df: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The line item facts from the order facts, which have all but the products already.

    If order facts and lines are stored by order_id, only the result is shuffled, to meet its products.
    """
    pairs = items.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    prods = products.select("product_id", "product_category_name", "product_category_name_english").distinct()
    return order_facts_df.join(pairs, "order_id").join(prods, "product_id").select(
        *ORDER_CUSTOMER_COLUMNS,
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "order_calculated_total",
        "order_paid_total",
        "year",
        "month",
    )


def customer_status(n_orders: Column, last_order: Column, as_of: str | None, inactive_days: int) -> Column:
    """'new' with one order, however old; else 'inactive' past the idle limit; else 'regular'."""
    day = F.lit(as_of).cast("date") if as_of else F.current_date()
    return (
        F.when(n_orders == 1, F.lit("new"))
        .when(F.datediff(day, F.to_date(last_order)) > inactive_days, F.lit("inactive"))
        .otherwise(F.lit("regular"))
    )


def customer_summary(
    order_facts_df: DataFrame,
    as_of: str | None = config.DEFAULT_AS_OF,
    inactive_days: int = config.INACTIVE_DAYS,
) -> DataFrame:
    """Lifetime KPIs per customer row of the order fact table.

    A single aggregation with map-side partial aggregates: a reseller with a
    huge number of orders is summed per task before the shuffle.
    """
    agg = order_facts_df.groupBy("customer_id", "customer_unique_id", "customer_city", "customer_state").agg(
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"),  # a fact always has its order
        F.sum(cents("order_paid_total")).alias("lifetime"),
    )
    n = F.col("total_orders")
    lifetime = to_money("lifetime")
    span = F.datediff(F.to_date("last_order_date"), F.to_date("first_order_date"))
    return agg.select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "first_order_date",
        "last_order_date",
        "total_orders",
        lifetime.alias("total_lifetime_value"),
        (lifetime / n).alias("avg_order_value"),
        span.alias("days_as_customer"),
        F.when(n > 1, span / (n - 1)).alias("avg_days_between_orders"),
        customer_status(n, F.col("last_order_date"), as_of, inactive_days).alias("customer_status"),
    )


def _orders_and_customers(line_facts: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Distinct orders and customers, sale dates and sums per group, without copying rows for each distinct count.

    An order has one customer, so rows are grouped per order, then per customer, then as a whole; each
    step counts the groups of the one before it.
    """
    sale = [F.min("first_sale_date").alias("first_sale_date"), F.max("last_sale_date").alias("last_sale_date")]
    more = [F.sum(name).alias(name) for name in sums]
    date = F.col("order_purchase_timestamp")
    rows = line_facts.withColumns({"first_sale_date": date, "last_sale_date": date, **sums})
    per_order = rows.groupBy(*keys, "customer_id", "order_id").agg(*sale, *more)
    per_customer = per_order.groupBy(*keys, "customer_id").agg(F.count("order_id").alias("number_of_orders"), *sale, *more)
    return per_customer.groupBy(*keys).agg(
        F.sum("number_of_orders").alias("number_of_orders"), F.count("customer_id").alias("number_of_customers"), *sale, *more
    )


def product_performance(line_facts: DataFrame, grain: str = "order_totals") -> DataFrame:
    """Orders, customers, sale dates and revenue per product.

    grain='order_totals' groups by product, English category and the pair of
    whole-order totals (so a product has one row per distinct pair of totals,
    and the totals are reported as they are, not summed). grain='product'
    groups by product and English category and sums the order totals: the
    value of orders containing the product, not additive across products.
    """
    keys = ["product_id", "product_category_name_english"]
    if grain == "order_totals":
        agg = _orders_and_customers(line_facts, [*keys, "order_calculated_total", "order_paid_total"], {})
        expected = F.col("order_calculated_total")
        actual = F.col("order_paid_total")
    elif grain == "product":
        totals = {"exp": cents("order_calculated_total"), "act": cents("order_paid_total")}
        agg = _orders_and_customers(line_facts, keys, totals)
        expected = to_money("exp")
        actual = to_money("act")
    else:
        raise ValueError("grain is 'order_totals' or 'product'")
    n = F.col("number_of_orders")
    return agg.select(
        *keys,
        "number_of_orders",
        "number_of_customers",
        "first_sale_date",
        "last_sale_date",
        expected.alias("total_revenue_expected"),
        actual.alias("total_actual_revenue"),
        (expected / n).alias("expected_revenue_per_product"),
        (actual / n).alias("actual_revenue_per_product"),
    )
