"""A star schema for dashboards: every sold line as a fact, joined without loss to its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators import keep_first

#: Id of the member that stands for everything missing from a dimension.
UNKNOWN = "unknown"


def dimension(rows: DataFrame, key: str) -> DataFrame:
    """One row per id, the first by the other columns, and the unknown member with NULLs."""
    rest = [c for c in rows.columns if c != key]
    unknown = rows.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key))
    members = keep_first(rows.where(F.col(key).isNotNull() & (F.col(key) != UNKNOWN)), [key], rest)
    return members.unionByName(unknown, allowMissingColumns=True)


def sales_facts(items: DataFrame, orders: DataFrame, accounts: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per clean line, repeats included, with ids that its dimensions have.

    An id that a dimension lacks becomes `unknown` only after the joins, so this id, which may
    stand for a large share of the lines, is never one that lines are shuffled by.
    """
    known_accounts = accounts.select(F.col("customer_id").alias("account")).distinct()
    bought = orders.join(known_accounts, F.col("customer_id") == F.col("account"), "left").select(
        "order_id", "account", F.to_date("order_purchase_timestamp").alias("purchase_date")
    )
    known_products = products.select(F.col("product_id").alias("known_product")).distinct()
    known_sellers = sellers.select(F.col("seller_id").alias("known_seller")).distinct()
    joined = (
        items.join(bought, "order_id", "left")
        .join(known_products, F.col("product_id") == F.col("known_product"), "left")
        .join(known_sellers, F.col("seller_id") == F.col("known_seller"), "left")
    )
    return joined.select(
        "order_id",
        "order_item_id",
        F.coalesce("known_product", F.lit(UNKNOWN)).alias("product_id"),
        F.coalesce("known_seller", F.lit(UNKNOWN)).alias("seller_id"),
        F.coalesce("account", F.lit(UNKNOWN)).alias("customer_id"),
        "purchase_date",
        "price",
        "freight_value",
    )
