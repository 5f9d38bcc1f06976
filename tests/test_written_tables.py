"""Tables keep every value and only the latest rows, whatever the session's settings.

All rows below are made up for the tests.
"""

from inspect import unwrap

from pyspark.sql import functions as F

from ordersmith import jobs
from ordersmith.plans import profiling
from ordersmith.schemas import RAW_SELLERS
from ordersmith.sources.csv_landing import write_csv_landing
from ordersmith.sources.raw import read_raw
from ordersmith.sources.tables import read_table, write_table
from tests.conftest import data_root


def test_csv_keeps_line_breaks(spark, tmp_path):
    rows = [("s1", 1, "two\nlines", "SP"), ("s2", 2, 'a "quoted", name\r\n', " sp"), ("s3", None, None, None)]
    path = write_csv_landing(spark.createDataFrame(rows, RAW_SELLERS), f"{tmp_path}/raw_sellers")
    assert sorted(map(tuple, read_raw(spark, path, "raw_sellers", "csv").collect())) == rows


def test_overwriting_leaves_no_old_partition(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for month in (1, 2):
            rows = spark.range(3).withColumn("month", F.lit(month))
            write_table(rows, str(tmp_path), "clean", "facts", ["month"], register=False)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert {r["month"] for r in read_table(spark, str(tmp_path), "clean", "facts").collect()} == {2}


def test_city_spellings_are_case_folded(spark):
    customers = spark.createDataFrame([("straße",), ("straße",), ("belo  horizonte",), (None,)], "customer_city string")
    sellers = spark.createDataFrame([("STRASSE",), ("belém",)], "seller_city string")
    assert [tuple(r) for r in profiling.city_spelling_variants(customers, sellers).collect()] == [("strasse", 2, 2, 1)]


def test_line_facts_scan_lines_once(spark):
    plan = unwrap(jobs.line_item_facts)(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "raw_order_items" in line for line in plan.splitlines()) == 1
