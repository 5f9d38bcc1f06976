"""Zone/table layout of written tables: `<root>/<zone>/<table>`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordersmith.sources.catalog import register_table


def table_path(root: str, zone: str, name: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{name}"


def write_table(
    df: DataFrame,
    root: str,
    zone: str,
    name: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    register: bool = True,
    cluster_by: Sequence[str] = (),
    bucket_by: str | None = None,
) -> str:
    """Write a table as Snappy Parquet and (optionally) register it in the catalog.

    `overwrite` replaces the previous output of the table as a whole, so a
    rerun after a failure leaves no partial table behind. A partitioned table
    with `cluster_by` keys is range-partitioned by (partition columns, keys)
    first: tasks get balanced slices from sampled bounds, a partition value
    holding a large share of the rows (or the only value) is split across
    many tasks, and each task writes into one or two partition folders.

    With `bucket_by`, rows of equal keys are stored side by side, in as many buckets as the session has
    shuffle partitions. Read by its catalog entry, which such a table always gets, it joins and groups
    by that key without a shuffle.
    """
    path = table_path(root, zone, name)
    if bucket_by:
        # Dealt by the same key as the buckets, each bucket is written by one task; Spark leaves this out if the rows lie so already.
        df = df.repartition(bucket_by)
    writer_df = df.repartitionByRange(*partition_by, *cluster_by) if partition_by and cluster_by else df
    writer = writer_df.write.mode(mode).option("compression", "snappy")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")  # whatever the session's setting
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{zone}`")
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer.bucketBy(buckets, bucket_by).sortBy(bucket_by).option("path", path).saveAsTable(f"{zone}.{name}")
        return path
    writer.parquet(path)
    if register:
        register_table(df.sparkSession, zone, name, path, df.schema, partition_by)
    return path


def read_table(
    spark: SparkSession,
    root: str,
    zone: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a written table; with a declared schema an empty partitioned table still reads."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, zone, name))
