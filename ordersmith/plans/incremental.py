"""Incremental maintenance of keyed tables: merge a batch by key, rewriting only what it touches.

A keyed table is a versioned table (`sources/versions.py`). Its parts are either hash buckets of the key
or periods. With periods, all rows of a key stand in the period in which the key was first seen: the
table's own key column, read alone, is the index that tells it. A batch of new rows then touches
the latest parts and few others, however large the table has grown. Merges are idempotent: merging
the same batch again leaves the table as it was.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersmith import config
from ordersmith.operators import keep_first, likely_matching
from ordersmith.plans import cleaning, marts
from ordersmith.schemas import CLEAN_ORDERS, ORDER_COLUMNS, RAW_ORDER_ITEMS, RAW_ORDER_PAYMENTS, RAW_ORDERS
from ordersmith.sources.versions import PART, listed_parts, read_parts, read_version, write_version

BATCH = "batch_id"

# Buckets of a keyed table. A merge rewrites only the buckets it touches;
# size it so one bucket holds a few hundred MB at the table's full size.
DEFAULT_BUCKETS = 16


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _parts_of(rows: DataFrame) -> list[str]:
    return [r[0] for r in rows.select(PART).distinct().collect()]


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, key: str, version: int | None = None) -> DataFrame:
    """A keyed table, by default in its latest version; empty before the first merge."""
    return read_version(spark, path, schema, version)


def _in_first_period(batch: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The batch with each key's rows in the part that the table has it in, else in the first one of the batch.

    `known` is the table's key column, each key once. Only its keys that are likely in the batch are shuffled.
    """
    first = batch.groupBy(key).agg(F.min(PART).alias("first_part"))
    found = likely_matching(known, batch, key).withColumnRenamed(PART, "known_part")
    home = first.join(found, key, "left").select(key, F.coalesce("known_part", "first_part").alias(PART))
    return batch.drop(PART).join(home, key)


def merge_keep_first(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str,
    order_by: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    period: Column | None = None,
    waiting: str | None = None,
) -> int:
    """Merge `batch` into the keyed table at `path`, keeping per key the first row by `order_by`.

    Old and new rows of a key compete exactly as in a full keep-first, so the
    table after any sequence of merges equals keep-first over all batches.
    The parts are buckets of the key, or the given period (a string column) in
    which a key is first seen. Parts whose name begins with `waiting` hold rows not merged yet, which
    join the batch. Returns the number of the new version.
    """
    before = listed_parts(spark, path)
    late = [part for part in before[1] if waiting and part.startswith(waiting)]
    if late:
        batch = batch.unionByName(read_parts(spark, before[1], batch.schema, late).drop(PART))
    merged_parts = {part: folder for part, folder in before[1].items() if part not in late}
    rows = batch.where(F.col(key).isNotNull())
    if period is None:
        tagged = rows.withColumn(PART, bucket_of([key], buckets).cast("string"))
    else:
        tagged = _in_first_period(rows.withColumn(PART, period), read_parts(spark, merged_parts, T.StructType([batch.schema[key]])), key)
    touched = _parts_of(tagged)
    old = read_parts(spark, merged_parts, batch.schema, touched)
    merged = keep_first(old.unionByName(tagged.select(*old.columns)), [key], order_by)
    return write_version(merged, path, touched, (before[0], merged_parts), filled=True)


def replace_keys(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    touched_keys: DataFrame,
    key: str,
    buckets: int = DEFAULT_BUCKETS,
    period: str | None = None,
) -> int:
    """Every row whose key is in `touched_keys` is replaced by the rows of `new_rows` with that key
    (none, if it has none). Returns the number of the new version.

    The parts are buckets of the key. With a `period`, the new rows stand in the part of that name instead,
    and only the parts that hold a touched key are rewritten besides it.
    """
    keys = touched_keys.select(key).where(F.col(key).isNotNull()).distinct()
    before = listed_parts(spark, path)
    if period is None:
        part = bucket_of([key], buckets).cast("string")
        touched = _parts_of(keys.select(part.alias(PART)))
    else:
        part = F.lit(period)
        known = read_parts(spark, before[1], T.StructType([new_rows.schema[key]]))
        touched = list({period, *_parts_of(likely_matching(known, keys, key).join(keys, key, "left_semi"))})
    old = read_parts(spark, before[1], new_rows.schema, touched).join(keys, key, "left_anti")
    content = old.unionByName(new_rows.withColumn(PART, part).select(*old.columns))
    return write_version(content, path, touched, before)


def changed_rows(
    spark: SparkSession, path: str, schema: T.StructType, key: str, old: int, new: int, versions: Sequence[DataFrame] | None = None
) -> DataFrame:
    """The rows of version `new` whose key version `old` lacks, or has with other values.

    Returns the key, `change` (added or changed), `changed_columns` (names of the columns that
    differ, in table order; null if added), and the two rows as `before` and `after`. Two NULLs are
    equal. Parts that both versions share are not read, unless the rows of both are given as `versions`.
    """
    if versions is None:
        first, last = (listed_parts(spark, path, v)[1] for v in (old, new))
        moved = [p for p in last if first.get(p) != last[p]]
        versions = [read_parts(spark, folders, schema, moved) for folders in (first, last)]
    was = versions[0].select(F.col(key).alias("__key"), F.struct(*schema.names).alias("before"))
    now = versions[1].select(key, F.struct(*schema.names).alias("after"))
    both = now.join(was, F.col(key) == F.col("__key"), "left").drop("__key")
    names = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in schema.names]
    added = F.col("before").isNull()
    rows = both.select(
        key,
        F.when(added, "added").otherwise("changed").alias("change"),
        F.when(~added, F.concat_ws(",", *names)).alias("changed_columns"),
        "before",
        "after",
    )
    return rows.where("change = 'added' OR changed_columns != ''")


def store_batch(path: str, batch: DataFrame, batch_id: str) -> None:
    """Keep a batch of raw rows, partitioned by batch id.

    Storing the same batch id again replaces its rows, so a replayed batch is
    never counted twice.
    """
    (
        batch.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _stored(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame, key: str) -> DataFrame:
    """The kept rows of the given orders, and few others; an order's rows are all there or none is."""
    try:
        df = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return likely_matching(df.select(*schema.fieldNames()), keys, key, "order_id")


# ---------------------------------------------------------------- clean orders

# Parts of this name hold rows as they arrived, not yet merged into their months; readers choose among them.
ARRIVED = "arrived-"

# So many arrivals wait at most: the next one merges them all, and so rewrites the table once for all of them.
WAITING_ARRIVALS = 16


def _arrivals(folders: dict[str, str]) -> list[str]:
    return [part for part in folders if part.startswith(ARRIVED)]


def add_raw_orders(spark: SparkSession, path: str, raw_batch: DataFrame) -> int:
    """Upsert a small batch of raw orders into the clean orders table without rewriting the months that it touches.

    The batch becomes a part of its own, and reading the table keeps the first row of each order.
    Returns the number of the new version.
    """
    before = listed_parts(spark, path)
    if len(_arrivals(before[1])) >= WAITING_ARRIVALS:
        return merge_raw_orders(spark, path, raw_batch)
    part = f"{ARRIVED}{before[0] + 1}"
    return write_version(cleaning.name_order_columns(raw_batch).withColumn(PART, F.lit(part)), path, [part], before)


def merge_raw_orders(spark: SparkSession, path: str, raw_batch: DataFrame) -> int:
    """Clean a batch of raw orders and merge it into the clean orders table at `path`.

    The table's parts are purchase months: an order stays in the month in which it was first seen,
    `undated` if its first row had no purchase time. Returns the number of the new version.
    """
    named = cleaning.name_order_columns(raw_batch)
    month = F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit("undated"))
    return merge_keep_first(spark, path, named, "order_id", ORDER_COLUMNS[1:], period=month, waiting=ARRIVED)


def read_clean_orders(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    folders = listed_parts(spark, path, version)[1]
    rows = read_parts(spark, folders, CLEAN_ORDERS).drop(PART)
    return keep_first(rows, ["order_id"], ORDER_COLUMNS[1:]) if _arrivals(folders) else rows


def clean_order_changes(spark: SparkSession, path: str, old: int, new: int) -> DataFrame:
    """Orders that a later version of the clean orders table added or changed, with their old and new status."""
    whole = any(_arrivals(listed_parts(spark, path, v)[1]) for v in (old, new))
    versions = [read_clean_orders(spark, path, v) for v in (old, new)] if whole else None
    return changed_rows(spark, path, CLEAN_ORDERS, "order_id", old, new, versions).select(
        "order_id", "change", "changed_columns", F.col("before.order_status").alias("old_status"), F.col("after.order_status").alias("new_status")
    )


# ---------------------------------------------------------------- order facts


def merge_order_facts(
    spark: SparkSession,
    root: str,
    batch_id: str,
    raw_orders: DataFrame,
    raw_items: DataFrame,
    raw_payments: DataFrame,
    customers: DataFrame,
    as_of: str | None = config.DEFAULT_AS_OF,
) -> None:
    """Keep one day's raw orders, lines and payments and upsert the facts of the orders they name.

    Facts of the touched orders are recomputed from every batch kept so far
    and replace those orders' rows; an order that no longer qualifies loses
    its row. Replaying a batch id replaces its kept rows, so the facts do not
    change. An order's facts stand in the part of the last batch that named it:
    a merge shuffles and writes the batch and the parts it changes, and only
    scans the batches kept before and the customers.
    """
    stores = {"raw_orders": raw_orders, "raw_order_items": raw_items, "raw_order_payments": raw_payments}
    # The three stores are independent: write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(stores)) as pool:
        for f in [pool.submit(store_batch, f"{root}/seen/{name}", df, batch_id) for name, df in stores.items()]:
            f.result()
    named = raw_orders.select(F.col("col0").alias("order_id"))
    names = (
        named.unionByName(raw_items.select("order_id")).unionByName(raw_payments.select("order_id"))
    ).where(F.col("order_id").isNotNull()).distinct()
    seen_orders = _stored(spark, f"{root}/seen/raw_orders", RAW_ORDERS, names, "col0")
    facts = marts.order_facts(
        cleaning.clean_orders(seen_orders.join(names.withColumnRenamed("order_id", "col0"), "col0", "left_semi")),
        likely_matching(customers, seen_orders, "customer_id", "col1"),
        cleaning.clean_order_items(_stored(spark, f"{root}/seen/raw_order_items", RAW_ORDER_ITEMS, names, "order_id")),
        cleaning.clean_payments(_stored(spark, f"{root}/seen/raw_order_payments", RAW_ORDER_PAYMENTS, names, "order_id")),
        as_of=as_of,
    )
    # A part's name is also a folder's: other characters would be escaped there.
    replace_keys(spark, f"{root}/order_facts", facts, names, "order_id", period=re.sub(r"[^\w.-]", "_", batch_id))


def read_order_facts(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("order_id", T.StringType()),
                ("customer_id", T.StringType()),
                ("customer_unique_id", T.StringType()),
                ("customer_city", T.StringType()),
                ("customer_state", T.StringType()),
                ("order_status", T.StringType()),
                ("order_purchase_timestamp", T.TimestampNTZType()),
                ("order_delivered_customer_date", T.TimestampNTZType()),
                ("order_calculated_total", T.DoubleType()),
                ("order_paid_total", T.DoubleType()),
                ("payment_status", T.StringType()),
                ("total_items_count", T.LongType()),
                ("unique_products_count", T.LongType()),
                ("days_to_delivery", T.IntegerType()),
                ("year", T.IntegerType()),
                ("month", T.IntegerType()),
            ]
        ]
    )
    return read_keyed(spark, f"{root}/order_facts", schema, "order_id")
