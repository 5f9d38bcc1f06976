"""A run stores its tables by the keys that it needs next, so that orders and lines are not shuffled for each table."""

from pyspark.sql import functions as F

from ordersmith.plans import marts, pipeline, quality
from ordersmith.schemas import RAW_SCHEMAS
from ordersmith.sources.tables import read_table

DAY = "2024-01-01 10:00:00"


def _landed(spark, folder):
    """Three orders of two customers, made up for the tests; one is unpaid, and one line has an unknown product."""
    rows = {
        "raw_orders": [(f"o{n}", f"c{n % 2}", "delivered", DAY, None, None, None, None) for n in range(3)],
        "raw_customers": [("c0", "u0", 1, "city", "SP"), ("c1", "u1", 2, "city", "RJ")],
        "raw_order_items": [(f"o{n}", 1, p, "s", DAY, 5.0, 1.0) for n, p in enumerate(("p", "p", "other"))] + [("o9", 1, "p", "s", DAY, 2.0, 1.0)],
        "raw_order_payments": [("o0", 1, "card", 1, 6.0), ("o2", 1, "card", 1, 9.0)],
        "raw_products": [tuple("p" if f.name == "product_id" else "casa" if f.name == "product_category_name" else None for f in RAW_SCHEMAS["raw_products"])],
        "raw_category_translation": [("casa", "home")],
        "raw_sellers": [("s", 1, "city", "SP")],
    }
    for name, found in rows.items():
        spark.createDataFrame(found, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line]


def test_what_is_stored_by_order_is_not_shuffled_by_order(spark, tmp_path):
    source, root = _landed(spark, tmp_path / "in"), str(tmp_path / "out")
    clean = pipeline.run_cleaning(spark, source, root)
    pipeline.business_stage(spark, root, clean=clean)
    orders, items, payments = (clean[name] for name in pipeline.BY_ORDER)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        for check in (
            quality.orders_without_items(orders, items),
            quality.items_without_order(items, orders),
            quality.payments_without_order(payments, orders),
            quality.payment_mismatches(items, payments),
            quality.delivered_unpaid(orders, payments),
        ):
            assert not _exchanges(check)
        assert not _exchanges(marts.product_performance(spark.table("clean.order_line_item_facts_table")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    facts = read_table(spark, root, "clean", "order_facts_table").orderBy("order_id").collect()
    assert [(r["order_id"], r["customer_unique_id"], r["payment_status"]) for r in facts] == [("o0", "u0", "fully_paid"), ("o2", "u0", "overpaid")]
    lines = read_table(spark, root, "clean", "order_line_item_facts_table").collect()
    assert [(r["order_id"], r["product_id"], r["product_category_name_english"]) for r in lines] == [("o0", "p", "home")]


def test_lines_of_unknown_products_are_all_found(spark):
    # Made up: a line without a product is listed too, and a repeated line as often as it is there.
    items = spark.createDataFrame([("a", "p"), ("b", "x"), ("b", "x"), ("c", None)], "order_id string, product_id string")
    products = spark.createDataFrame([("p",), ("q",), (None,)], "product_id string")
    found = quality.items_without_product(items, products)
    assert found.columns == items.columns
    assert sorted(found.select(F.coalesce("product_id", F.lit("-")), "order_id").collect()) == [("-", "c"), ("x", "b"), ("x", "b")]
