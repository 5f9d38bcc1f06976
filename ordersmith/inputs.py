"""Raw landings of one source folder and their cleaned forms, built lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordersmith.plans import cleaning
from ordersmith.sources.raw import raw_path, read_raw


class Inputs:
    """The seven raw tables under `source_dir` and the six clean tables derived from them.

    Every attribute is a lazy DataFrame; nothing is read until a job acts.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, raw_path(self.source_dir, table, self.fmt), table, self.fmt)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.raw("raw_orders")

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.raw("raw_customers")

    @cached_property
    def raw_order_items(self) -> DataFrame:
        return self.raw("raw_order_items")

    @cached_property
    def raw_order_payments(self) -> DataFrame:
        return self.raw("raw_order_payments")

    @cached_property
    def raw_products(self) -> DataFrame:
        return self.raw("raw_products")

    @cached_property
    def raw_category_translation(self) -> DataFrame:
        return self.raw("raw_category_translation")

    @cached_property
    def raw_sellers(self) -> DataFrame:
        return self.raw("raw_sellers")

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw_orders)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw_customers)

    @cached_property
    def customers_by_account(self) -> DataFrame:
        return cleaning.clean_customers(self.raw_customers, dedupe_key="customer_id")

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw_order_items)

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw_order_payments)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw_products, self.raw_category_translation)

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.clean_sellers(self.raw_sellers)
