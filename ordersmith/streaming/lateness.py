"""How late raw order rows arrive against the event-time progress of the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith import config
from ordersmith.functions.time import parse_timestamp

# Rows per block of the arrival sequence. The running maximum is computed per
# block, then carried across blocks from the (small) table of block maxima.
BLOCK_ROWS = 1 << 20


def arrival_order(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows with their arrival position: file, then row within the file."""
    return raw_orders.select(
        "*",
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def late_order_arrivals(raw_orders: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Order rows that arrive after a newer purchase was already seen, and by how much.

    The stream's event-time progress at a row is the latest purchase time of
    all rows that arrived before it. A row whose own purchase time is older is
    late; `late_by_hours` is the gap. The running maximum is computed in two
    steps (within blocks of the arrival sequence, then across block maxima),
    so no single task has to see the whole stream.
    """
    arrived = arrival_order(raw_orders)
    ts = parse_timestamp("col3")
    rows = arrived.where(F.col("col0").isNotNull() & (F.col("col0") != F.lit(config.ORDERS_HEADER_ID))).select(
        F.col("col0").alias("order_id"),
        ts.alias("order_purchase_timestamp"),
        "file_time",
        "file_path",
        "row_index",
        F.floor(F.col("row_index") / block_rows).alias("block"),
    )
    block_key = ["file_time", "file_path", "block"]
    block_max = rows.groupBy(*block_key).agg(F.max("order_purchase_timestamp").alias("block_max"))
    carried = block_max.select(
        *block_key,
        F.max("block_max")
        .over(Window.orderBy(*block_key).rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_block"),
    )
    within = Window.partitionBy(*block_key).orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    progressed = rows.join(carried, block_key, "inner").withColumn(
        "progress", F.greatest(F.col("before_block"), F.max("order_purchase_timestamp").over(within))
    )
    late = progressed.where(F.col("order_purchase_timestamp") < F.col("progress"))
    # Zone-less timestamps: the gap is counted on the wall clock, not through a session time zone.
    gap = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("progress"))
    return late.select(
        "order_id",
        "order_purchase_timestamp",
        F.col("progress").alias("event_time_progress"),
        (gap / 3600.0).alias("late_by_hours"),
        "file_path",
        "row_index",
    )
