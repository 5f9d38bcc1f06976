"""How people buy: products found together, cohorts that come back, and what freight adds to a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products found in one order, with how often and how much more often than chance.

    A basket is the set of products of an order, so further units count once. Each basket is joined
    to itself on the order, with the smaller id first: adaptive execution splits a partition that
    very large baskets fill, and the pairs are counted in part before they are shuffled. The lift
    is the pair's share of all baskets over the product of both shares.
    """
    baskets = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    orders_with = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.select(F.count_distinct("order_id")).scalar()
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    counted = pairs.join(orders_with.toDF("product_a", "orders_a"), "product_a").join(orders_with.toDF("product_b", "orders_b"), "product_b")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def cohort_retention(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many bought again each month after it.

    A person's active months are one small set, however many orders or accounts they have; cohorts are
    unfolded from these sets. `accounts` has one row per account.
    """
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    dated = orders.where("order_purchase_timestamp IS NOT NULL").select("customer_id", month.alias("month"))
    active = dated.distinct().join(accounts.select("customer_id", "customer_unique_id"), "customer_id")
    persons = active.groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    seen = persons.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = seen.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_persons"))
    # Everyone is active in their first month, so that row tells the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    sized = counted.withColumn("cohort_persons", size)
    share = F.col("active_persons") / F.col("cohort_persons")
    return sized.select("cohort_month", "months_since", "cohort_persons", "active_persons", share.alias("retention"))


def freight_share(monthly_sales: DataFrame) -> DataFrame:
    """Freight over goods value per category and month of `analytics.category_monthly_sales`; NULL without either."""
    share = F.when(F.col("item_value") != 0, F.col("freight") / F.col("item_value"))
    return monthly_sales.select("product_category_name_english", "year", "month", "item_value", "freight", share.alias("freight_share"))
