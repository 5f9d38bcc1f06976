"""Declared schemas of the raw landings and of the clean tables.

Raw tables are read with these schemas instead of inferring types, so a dirty
landing cannot change a column's type from one day to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_ORDERS = _struct(*[(f"col{i}", S) for i in range(8)])

RAW_CUSTOMERS = _struct(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", L),
    ("customer_city", S),
    ("customer_state", S),
)

RAW_ORDER_ITEMS = _struct(
    ("order_id", S),
    ("order_item_id", L),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", S),
    ("price", D),
    ("freight_value", D),
)

RAW_ORDER_PAYMENTS = _struct(
    ("order_id", S),
    ("payment_sequential", L),
    ("payment_type", S),
    ("payment_installments", L),
    ("payment_value", D),
)

RAW_PRODUCTS = _struct(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", L),
    ("product_description_lenght", L),
    ("product_photos_qty", L),
    ("product_weight_g", L),
    ("product_length_cm", L),
    ("product_height_cm", L),
    ("product_width_cm", L),
)

RAW_CATEGORY_TRANSLATION = _struct(("col0", S), ("col1", S))

RAW_SELLERS = _struct(
    ("seller_id", S),
    ("seller_zip_code_prefix", L),
    ("seller_city", S),
    ("seller_state", S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_order_payments": RAW_ORDER_PAYMENTS,
    "raw_products": RAW_PRODUCTS,
    "raw_category_translation": RAW_CATEGORY_TRANSLATION,
    "raw_sellers": RAW_SELLERS,
}

CLEAN_ORDERS = _struct(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

CLEAN_ORDER_ITEMS = _struct(
    ("order_id", S),
    ("order_item_id", S),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", D),
    ("freight_value", D),
    ("total_price", D),
)

CLEAN_PAYMENTS = RAW_ORDER_PAYMENTS
CLEAN_CUSTOMERS = RAW_CUSTOMERS
CLEAN_SELLERS = RAW_SELLERS

CLEAN_PRODUCTS = _struct(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_length", L),
    ("product_description_length", L),
    ("product_photos_qty", L),
    ("product_weight_g", L),
    ("product_length_cm", L),
    ("product_height_cm", L),
    ("product_width_cm", L),
    ("product_category_name_english", S),
    ("product_dimension_cm3", L),
)

ORDER_COLUMNS = [f.name for f in CLEAN_ORDERS.fields]
ITEM_COLUMNS = [f.name for f in CLEAN_ORDER_ITEMS.fields]
PAYMENT_COLUMNS = [f.name for f in CLEAN_PAYMENTS.fields]
