"""Streaming jobs over raw landings: cleaners, running totals, reconciliation and windows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordersmith import config
from ordersmith.functions.money import CENTS, cents, nan_to_null, to_money
from ordersmith.functions.time import parse_timestamp
from ordersmith.plans import cleaning, incremental
from ordersmith.schemas import RAW_SCHEMAS
from ordersmith.session import checkpoint_root


def raw_stream(spark: SparkSession, landing: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw table's landing folder read as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_orders_stream(
    raw_orders: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert every micro-batch of raw orders into the clean orders table by order_id.

    The kept row of an order is the first by the other columns, even when the
    better row arrives in a later micro-batch. A micro-batch is written once and
    the rest of the table stays as it is; read it by `incremental.read_clean_orders`.
    """
    spark = raw_orders.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.add_raw_orders(spark, table_path, batch)

    return _start(raw_orders.writeStream.foreachBatch(merge), checkpoint, available_now)


def clean_items_stream(
    raw_items: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean arriving order lines and append them to a Parquet table, each raw row once."""
    cleaned = cleaning.clean_order_items(raw_items)
    writer = cleaned.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def _distinct_payments(raw_payments: DataFrame) -> DataFrame:
    """Clean payment rows (without the cross-batch repeat removal) packed as one struct per row."""
    value = nan_to_null("payment_value")
    kept = raw_payments.where(F.col("order_id").isNotNull() & value.isNotNull() & (value > 0))
    return kept.select(
        "order_id",
        F.struct("payment_sequential", "payment_type", "payment_installments", "payment_value").alias("payment"),
    )


def _sum_payment_set(col: str) -> F.Column:
    """Exact sum in cents of the payment values in an array of payment structs."""
    return F.aggregate(
        F.col(col),
        F.lit(Decimal("0")).cast("decimal(28,2)"),
        lambda acc, p: (acc + F.coalesce(cents(p["payment_value"]), F.lit(Decimal("0")))).cast("decimal(28,2)"),
    )


def payment_totals_stream(
    raw_payments: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running amount paid per order.

    The state per order is the set of its distinct payment rows, so a payment
    repeated in a later micro-batch adds nothing. Orders whose total changed
    in a micro-batch are upserted into the totals table.
    """
    spark = raw_payments.sparkSession
    state = _distinct_payments(raw_payments).groupBy("order_id").agg(F.collect_set("payment").alias("payments"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("order_id", to_money(_sum_payment_set("payments")).alias("calculated_total_payments"))
        incremental.replace_keys(spark, table_path, rows, batch.select("order_id"), "order_id")

    return _start(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def payment_mismatch_stream(
    raw_items: DataFrame,
    raw_payments: DataFrame,
    table_path: str,
    checkpoint: str,
    tolerance: float = config.PAYMENT_TOLERANCE,
    available_now: bool = True,
) -> StreamingQuery:
    """Orders whose streamed lines and payments disagree by more than the tolerance.

    Lines and payments of an order meet in one keyed state (due as an exact
    running sum, payments as a set of distinct rows). Every order a
    micro-batch changes is re-judged: listed if it mismatches, removed if it
    now balances.
    """
    spark = raw_items.sparkSession
    items = cleaning.clean_order_items(raw_items).where(F.col("order_id").isNotNull())
    lines = items.select(
        "order_id",
        cents("total_price").cast("decimal(28,2)").alias("line_total"),
        F.lit(None).cast(_distinct_payments(raw_payments).schema["payment"].dataType).alias("payment"),
    )
    pays = _distinct_payments(raw_payments).select(
        "order_id", F.lit(None).cast("decimal(28,2)").alias("line_total"), "payment"
    )
    state = lines.unionByName(pays).groupBy("order_id").agg(
        F.sum("line_total").alias("due"), F.collect_set("payment").alias("payments")
    )
    tol = F.lit(Decimal(str(tolerance))).cast(CENTS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        judged = batch.select("order_id", "due", _sum_payment_set("payments").alias("paid"), F.size("payments").alias("n"))
        diff = F.abs(F.col("due") - F.col("paid"))
        mismatches = judged.where(F.col("due").isNotNull() & (F.col("n") > 0) & (diff > tol)).select(
            "order_id",
            to_money("due").alias("calculated_total_oi"),
            to_money("paid").alias("calculated_total_payments"),
            to_money(diff).alias("difference"),
        )
        incremental.replace_keys(spark, table_path, mismatches, batch.select("order_id"), "order_id")

    return _start(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def hourly_orders_stream(
    raw_orders: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct orders per purchase hour, rows of any lateness counted in their own hour.

    The (order, hour) pairs seen so far are a table partitioned by purchase
    month. A micro-batch reads only the months that it has rows for, appends the
    pairs not seen before, and publishes their counts per hour as a delta;
    `read_hourly_orders` sums the deltas, so a late row corrects its hour. A
    micro-batch that is replayed looks only at earlier ones and rewrites its
    own delta, so nothing is counted twice.
    """
    spark = raw_orders.sparkSession
    ts = parse_timestamp("col3")
    hour = ts - F.make_dt_interval(mins=F.minute(ts), secs=F.second(ts))
    rows = raw_orders.where(
        F.col("col0").isNotNull() & (F.col("col0") != F.lit(config.ORDERS_HEADER_ID)) & ts.isNotNull()
    ).select(F.col("col0").alias("order_id"), hour.alias("window_start"), F.trunc(F.to_date(ts), "month").alias("purchase_month"))
    pairs_path, counts_path = f"{table_path}/pairs", f"{table_path}/counts"
    key = ["purchase_month", "window_start", "order_id"]

    def write_delta(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.distinct()
        months = [r[0] for r in batch.select("purchase_month").distinct().collect()]
        try:
            seen = spark.read.schema(HOURLY_PAIRS).parquet(pairs_path)
        except AnalysisException:
            seen = spark.createDataFrame([], HOURLY_PAIRS)
        seen = seen.where(F.col("purchase_month").isin(months) & (F.col("micro_batch") < batch_id))
        fresh = pairs.join(seen, key, "left_anti").withColumn("micro_batch", F.lit(batch_id).cast("bigint")).checkpoint()
        fresh.write.mode("append").partitionBy("purchase_month").parquet(pairs_path)
        (
            fresh.groupBy("window_start", "micro_batch")
            .agg(F.count(F.lit(1)).alias("orders"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("micro_batch")
            .parquet(counts_path)
        )

    checkpoint_root(spark)
    return _start(rows.writeStream.outputMode("append").foreachBatch(write_delta), checkpoint, available_now)


def read_hourly_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """Distinct orders per purchase hour: the sum of the per-micro-batch deltas."""
    schema = "window_start timestamp_ntz, orders bigint, micro_batch bigint"
    return (
        spark.read.schema(schema)
        .parquet(f"{table_path}/counts")
        .groupBy("window_start")
        .agg(F.sum("orders").cast("bigint").alias("orders"))
    )


def daily_sales_stream(
    raw_items: DataFrame,
    clean_orders: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily lines and goods value of streamed clean lines, dated by their clean order's purchase day.

    A stream-static join: each micro-batch of lines meets the clean orders
    table; lines of unknown orders or orders without a purchase time drop out.
    """
    spark = raw_items.sparkSession
    dates = clean_orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date")
    )
    lines = cleaning.clean_order_items(raw_items).join(dates, "order_id", "inner")
    state = lines.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(cents("price")).alias("value")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("purchase_date", "lines", to_money("value").alias("item_value"))
        incremental.replace_keys(spark, table_path, out, out.select("purchase_date"), "purchase_date")

    return _start(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


# Schemas of the keyed tables the streaming jobs maintain.
PAYMENT_TOTALS = T.StructType(
    [T.StructField("order_id", T.StringType()), T.StructField("calculated_total_payments", T.DoubleType())]
)
MISMATCHES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("calculated_total_oi", T.DoubleType()),
        T.StructField("calculated_total_payments", T.DoubleType()),
        T.StructField("difference", T.DoubleType()),
    ]
)
HOURLY_PAIRS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("micro_batch", T.LongType()),
        T.StructField("purchase_month", T.DateType()),
    ]
)
DAILY_SALES = T.StructType(
    [
        T.StructField("purchase_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("item_value", T.DoubleType()),
    ]
)
