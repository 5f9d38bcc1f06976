"""The six cleaners: raw landing in, one clean table out.

Each cleaner is a pure DataFrame -> DataFrame function; nothing runs until the
result is written or read. Steps follow a fixed order because the order
changes the result (a person whose surviving row has an invalid state is
dropped, even if another of its rows was valid).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith import config
from ordersmith.functions.money import nan_to_null
from ordersmith.functions.text import remove_spaces, trim_spaces
from ordersmith.functions.time import parse_timestamp
from ordersmith.operators import (
    cap,
    checked_broadcast,
    drop_exact_duplicates,
    fill_defaults,
    keep_above,
    keep_allowed,
    keep_first,
    require,
)
from ordersmith.schemas import ORDER_COLUMNS

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def name_order_columns(raw_orders: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Give the positional order columns their names and types, dropping id-less and header rows.

    Columns named in `carry` pass through unchanged after the order columns.
    """
    named = raw_orders.select(
        F.col("col0").alias("order_id"),
        F.col("col1").alias("customer_id"),
        F.lower(remove_spaces("col2")).alias("order_status"),
        *[parse_timestamp(f"col{i + 3}").alias(name) for i, name in enumerate(ORDER_TIMESTAMPS)],
        *carry,
    )
    return named.where(
        F.col("order_id").isNotNull() & (F.col("order_id") != F.lit(config.ORDERS_HEADER_ID))
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order_id, statuses normalised, timestamps parsed.

    The status loses every space and is lower-cased (a trailing tab stays, so
    'delivered\\t' is not 'delivered'). Of several rows of one order the first
    by the other seven columns, ascending with NULLs last, survives.
    """
    named = name_order_columns(raw_orders)
    return keep_first(named, ["order_id"], ORDER_COLUMNS[1:])


def clean_customers(
    raw_customers: DataFrame,
    states: Iterable[str] = config.VALID_STATES,
    dedupe_key: str = "customer_unique_id",
) -> DataFrame:
    """One row per person (or per account with dedupe_key='customer_id').

    Deduplication runs on raw values before normalising; the city is trimmed
    of outer spaces and lower-cased, a missing zip becomes 0, and the state is
    upper-cased but not trimmed, so ' SP' fails the state check.
    """
    others = [
        c
        for c in ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
        if c != dedupe_key
    ]
    first = keep_first(raw_customers, [dedupe_key], others)
    normalised = first.withColumns(
        {
            "customer_city": F.lower(trim_spaces("customer_city")),
            "customer_state": F.upper(F.col("customer_state")),
        }
    )
    filled = fill_defaults(normalised, {"customer_zip_code_prefix": 0})
    return keep_allowed(filled, "customer_state", states).select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


def clean_order_items(raw_items: DataFrame) -> DataFrame:
    """Typed order lines with a line total; negative and missing prices go, zero stays.

    Lines are never deduplicated: repeated units of a product are separate lines.
    """
    typed = raw_items.select(
        F.col("order_id"),
        F.col("order_item_id").cast("string").alias("order_item_id"),
        F.col("product_id"),
        F.col("seller_id"),
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        nan_to_null("price").alias("price"),
        nan_to_null("freight_value").alias("freight_value"),
    )
    kept = keep_above(typed, "price", 0, inclusive=True)
    return kept.withColumn("total_price", F.col("price") + F.col("freight_value"))


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments with an order and a positive amount, exact repeats removed."""
    typed = raw_payments.withColumn("payment_value", nan_to_null("payment_value"))
    present = require(typed, ["order_id", "payment_value"])
    positive = keep_above(present, "payment_value", 0, inclusive=False)
    return drop_exact_duplicates(positive).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
    )


def category_translations(raw_translation: DataFrame) -> DataFrame:
    """Portuguese to English category names: header row removed, exact repeats once."""
    named = raw_translation.select(
        F.col("col0").alias("product_category_name"),
        F.col("col1").alias("product_category_name_english"),
    ).where(F.col("product_category_name") != F.lit(config.TRANSLATION_HEADER_KEY))
    return drop_exact_duplicates(named)


def clean_products(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Products with an English category and a package volume.

    The translation is a small fixed lookup; it is broadcast once a count has
    proved it small, so the product side is never shuffled for this join.
    Products with a NULL or untranslated category drop out.
    """
    lookup = checked_broadcast(category_translations(raw_translation))
    renamed = raw_products.withColumnsRenamed(
        {
            "product_name_lenght": "product_name_length",
            "product_description_lenght": "product_description_length",
        }
    )
    joined = renamed.join(lookup, "product_category_name", "inner")
    kept = require(joined, ["product_id"])
    volume = F.try_multiply(
        F.try_multiply(F.col("product_length_cm"), F.col("product_height_cm")), F.col("product_width_cm")
    )
    return kept.select(
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_category_name_english",
        volume.alias("product_dimension_cm3"),
    )


def clean_sellers(raw_sellers: DataFrame, states: Iterable[str] = config.VALID_STATES) -> DataFrame:
    """One row per seller with normalised city and state (here the state is trimmed too)."""
    present = require(raw_sellers, ["seller_id"])
    normalised = present.withColumns(
        {
            "seller_city": F.lower(trim_spaces("seller_city")),
            "seller_state": F.upper(trim_spaces("seller_state")),
        }
    )
    first = keep_first(normalised, ["seller_id"], ["seller_zip_code_prefix", "seller_city", "seller_state"])
    return keep_allowed(first, "seller_state", states).select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )


def first_raw_orders(raw_orders: DataFrame, n: int = 1000) -> DataFrame:
    """The first n raw order rows by all eight columns, ascending, NULLs last.

    A repeatable cap for trial runs: a global top-n, which Spark plans as a
    per-partition top-n followed by a merge of at most n rows per partition.
    """
    return cap(raw_orders, n, [f"col{i}" for i in range(8)])


def capped_clean_orders(raw_orders: DataFrame, n: int = 1000) -> DataFrame:
    """Clean only the first n raw orders (see first_raw_orders)."""
    return clean_orders(first_raw_orders(raw_orders, n))
