"""Small hand-built tables for the cleaning, reconciliation and mart rules.

All ids, names and amounts below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from ordersmith.plans import cleaning, marts, quality, reports
from ordersmith.schemas import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDER_PAYMENTS, RAW_ORDERS, RAW_PRODUCTS, RAW_SELLERS


def _orders(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDERS)


def _order(oid, cust="c1", status="delivered", bought="2023-01-01 10:00:00", delivered="2023-01-05 10:00:00"):
    return (oid, cust, status, bought, bought, bought, delivered, "2023-01-20 00:00:00")


def _items(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDER_ITEMS)


def _payments(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDER_PAYMENTS)


def _customers(spark, rows):
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def test_status_and_timestamps(spark):
    raw = _orders(
        spark,
        [
            ("o1", "c1", " Deli vered ", "", "x", "0000-00-00 00:00:00", "N/A", "2023-01-20 00:00:00"),
            ("o2", "c1", "delivered\t", "2023-01-01 23:59:00", None, None, "2023-01-02 00:01:00", None),
            ("order_id", "customer_id", "order_status", "a", "b", "c", "d", "e"),
            (None, "c1", "shipped", None, None, None, None, None),
        ],
    )
    rows = {r.order_id: r for r in cleaning.clean_orders(raw).collect()}
    assert set(rows) == {"o1", "o2"}
    assert rows["o1"].order_status == "delivered"
    assert rows["o1"].order_purchase_timestamp is None and rows["o1"].order_approved_at is None
    assert rows["o1"].order_estimated_delivery_date == dt.datetime(2023, 1, 20)
    assert rows["o2"].order_status == "delivered\t"


def test_keep_first_order_row(spark):
    raw = _orders(spark, [_order("o1", cust="c2"), _order("o1", cust="c1"), _order("o1", cust=None)])
    (row,) = cleaning.clean_orders(raw).collect()
    assert row.customer_id == "c1"


def test_customer_normalisation_and_state_rules(spark):
    raw = _customers(
        spark,
        [
            ("c1", "u1", None, " SÃO Paulo ", "sp"),
            ("c2", "u2", 123, "Rio", " SP"),
            ("c3", "u3", 5, "x", "XX"),
            ("c4", "u4", 5, "y", "SP"),
            ("c5", "u4", 6, "z", "XX"),
        ],
    )
    rows = {r.customer_id: r for r in cleaning.clean_customers(raw).collect()}
    assert set(rows) == {"c1", "c4"}
    assert (rows["c1"].customer_zip_code_prefix, rows["c1"].customer_city, rows["c1"].customer_state) == (0, "são paulo", "SP")
    by_account = {r.customer_id for r in cleaning.clean_customers(raw, dedupe_key="customer_id").collect()}
    assert by_account == {"c1", "c4"}


def test_seller_rules(spark):
    raw = spark.createDataFrame(
        [("s1", 1, "a", "XX"), ("s1", 1, "b", "SP"), ("s2", 2, " Rio ", " sp"), (None, 3, "c", "SP")], RAW_SELLERS
    )
    rows = {r.seller_id: r for r in cleaning.clean_sellers(raw).collect()}
    assert set(rows) == {"s2"}
    assert (rows["s2"].seller_city, rows["s2"].seller_state) == ("rio", "SP")


def test_item_prices_and_totals(spark):
    raw = _items(
        spark,
        [
            ("o1", 1, "p", "s", "2023-01-01 00:00:00", -1.0, 1.0),
            ("o1", 2, "p", "s", "not set", 0.0, 1.5),
            ("o1", 3, "p", "s", "", None, 1.0),
            ("o1", 4, "p", "s", "", float("nan"), 1.0),
            ("o1", None, "p", "s", "", 10.0, None),
        ],
    )
    rows = cleaning.clean_order_items(raw).orderBy("price").collect()
    assert [r.price for r in rows] == [0.0, 10.0]
    assert rows[0].order_item_id == "2" and rows[0].total_price == 1.5 and rows[0].shipping_limit_date is None
    assert rows[1].order_item_id is None and rows[1].total_price is None
    assert {r.price for r in quality.non_positive_prices(raw).collect()} == {-1.0, 0.0}


def test_payment_dedup(spark):
    raw = _payments(
        spark,
        [("o1", 1, "credit_card", 1, 10.0), ("o1", 1, "credit_card", 1, 10.0), ("o1", 2, "credit_card", 1, 10.0),
         ("o1", 3, "voucher", 1, 0.0), ("o1", 4, "voucher", 1, None), (None, 1, "boleto", 1, 5.0),
         ("o1", 5, "voucher", 1, float("nan"))],
    )
    assert cleaning.clean_payments(raw).count() == 2


def test_product_volume(spark):
    raw = spark.createDataFrame(
        [("p1", "a", 1, 1, 1, 1, 2, 3, 4), ("p2", "a", 1, 1, 1, 1, 2, 3, None), ("p3", "a", 1, 1, 1, 1, 2**40, 2**40, 2),
         ("p4", None, 1, 1, 1, 1, 1, 1, 1), ("p5", "b", 1, 1, 1, 1, 1, 1, 1), (None, "a", 1, 1, 1, 1, 1, 1, 1)],
        RAW_PRODUCTS,
    )
    tr = spark.createDataFrame([("product_category_name", "product_category_name_english"), ("a", "A"), ("a", "A")], "col0 string, col1 string")
    rows = {r.product_id: r.product_dimension_cm3 for r in cleaning.clean_products(raw, tr).collect()}
    assert rows == {"p1": 24, "p2": None, "p3": None}


def _fact_inputs(spark, paid):
    orders = cleaning.clean_orders(_orders(spark, [_order(f"o{i}") for i in range(len(paid))]))
    customers = cleaning.clean_customers(_customers(spark, [("c1", "u1", 1, "x", "SP")]))
    items = cleaning.clean_order_items(
        _items(spark, [(f"o{i}", 1, "p1", "s1", "2023-01-01 00:00:00", 90.0, 10.0) for i in range(len(paid))])
    )
    payments = cleaning.clean_payments(
        _payments(spark, [(f"o{i}", 1, "credit_card", 1, v) for i, v in enumerate(paid) if v is not None])
    )
    return orders, customers, items, payments


def test_one_cent_tolerance(spark):
    orders, customers, items, payments = _fact_inputs(spark, [99.98, 99.99, 100.01, 100.02, None])
    facts = {r.order_id: r.payment_status for r in marts.order_facts(orders, customers, items, payments, include_unpaid=True).collect()}
    assert facts == {"o0": "underpaid", "o1": "fully_paid", "o2": "fully_paid", "o3": "overpaid", "o4": "unpaid"}
    mism = {r.order_id: r.difference for r in quality.payment_mismatches(items, payments).collect()}
    assert mism == {"o0": 0.02, "o3": 0.02}
    exact = {r.order_id for r in quality.payment_mismatches(items, payments, tolerance=0.0).collect()}
    assert exact == {"o0", "o1", "o2", "o3"}
    assert {r.order_id for r in quality.delivered_unpaid(orders, payments).collect()} == {"o4"}


def test_orphans_and_null_line_numbers(spark):
    orders = cleaning.clean_orders(_orders(spark, [_order("o1"), _order("o2")]))
    items = cleaning.clean_order_items(
        _items(spark, [("o1", None, "p1", "s1", "", 5.0, 1.0), (None, 1, "p1", "s1", "", 5.0, 1.0), ("o9", 1, "p1", "s1", "", 5.0, 1.0)])
    )
    assert {r.order_id for r in quality.orders_without_items(orders, items).collect()} == {"o2"}
    assert sorted(str(r.order_id) for r in quality.items_without_order(items, orders).collect()) == ["None", "o9"]
    summary = marts.order_line_summary(items).where(F.col("order_id") == "o1").collect()[0]
    assert summary.total_items_count == 0 and summary.unique_products_count == 1


def test_customer_summary_spacing_and_status(spark):
    facts = spark.createDataFrame(
        [
            ("o1", "c1", "u1", "x", "SP", dt.datetime(2023, 1, 1), 10.0),
            ("o2", "c1", "u1", "x", "SP", dt.datetime(2023, 1, 11), 20.0),
            ("o3", "c1", "u1", "x", "SP", dt.datetime(2023, 1, 26), 30.0),
            ("o4", "c2", "u2", "x", "SP", dt.datetime(2023, 1, 1), 5.0),
            ("o5", "c2", "u2", "x", "SP", dt.datetime(2023, 12, 2), 5.0),
            ("o6", "c3", "u3", "x", "SP", dt.datetime(2023, 1, 1), 5.0),
            ("o7", "c3", "u3", "x", "SP", dt.datetime(2023, 12, 1), 5.0),
            ("o8", "c4", "u4", "x", "SP", dt.datetime(2020, 1, 1), 5.0),
        ],
        "order_id string, customer_id string, customer_unique_id string, customer_city string, customer_state string, "
        "order_purchase_timestamp timestamp_ntz, order_paid_total double",
    )
    rows = {r.customer_id: r for r in marts.customer_summary(facts, as_of="2024-03-01").collect()}
    c1 = rows["c1"]
    assert (c1.days_as_customer, c1.avg_days_between_orders, c1.total_lifetime_value, c1.avg_order_value) == (25, 12.5, 60.0, 20.0)
    assert rows["c2"].customer_status == "regular"  # last order exactly 90 days before
    assert rows["c3"].customer_status == "inactive"  # 91 days
    assert rows["c4"].customer_status == "new" and rows["c4"].avg_days_between_orders is None


def test_product_performance_grains(spark):
    lines = spark.createDataFrame(
        [
            ("o1", "c1", "p1", "A", dt.datetime(2023, 1, 1), 50.0, 50.0),
            ("o2", "c2", "p1", "A", dt.datetime(2023, 1, 2), 50.0, 50.0),
            ("o3", "c3", "p1", "A", dt.datetime(2023, 1, 3), 80.0, 80.0),
        ],
        "order_id string, customer_id string, product_id string, product_category_name_english string, "
        "order_purchase_timestamp timestamp_ntz, order_calculated_total double, order_paid_total double",
    )
    rows = sorted((r.number_of_orders, r.total_revenue_expected, r.expected_revenue_per_product)
                  for r in marts.product_performance(lines).collect())
    assert rows == [(1, 80.0, 80.0), (2, 50.0, 25.0)]
    (one,) = marts.product_performance(lines, grain="product").collect()
    assert (one.number_of_orders, one.total_revenue_expected, one.expected_revenue_per_product) == (3, 180.0, 60.0)


def test_reports_on_empty_inputs(spark):
    empty_orders = cleaning.clean_orders(_orders(spark, []))
    empty_items = cleaning.clean_order_items(_items(spark, []))
    empty_pay = cleaning.clean_payments(_payments(spark, []))
    counted = {c: empty_orders for c in reports.SUMMARY_COLUMNS if "paid_orders" not in c or c.startswith("delivered") or c.startswith("cancelled")}
    for c in ("unpaid_orders_count", "overpaid_orders_count", "underpaid_orders_count"):
        counted.pop(c, None)
    facts = marts.order_facts(empty_orders, cleaning.clean_customers(_customers(spark, [])), empty_items, empty_pay)
    summary = reports.quality_summary(counted, facts, "2024-03-01 00:00:00")
    (row,) = summary.collect()
    assert all(row[c] == 0 for c in reports.SUMMARY_COLUMNS)
    log = reports.issues_log(summary).collect()
    assert len(log) == 7 and all(r["count"] == 0 for r in log) and all(r.issue_description for r in log)
