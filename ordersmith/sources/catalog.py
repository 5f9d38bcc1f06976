"""Session-catalog entries for written and landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersmith.schemas import RAW_SCHEMAS
from ordersmith.sources.raw import CSV_READ_OPTIONS


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    zone: str,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
) -> str:
    """Point the catalog entry `<zone>.<name>` at a Parquet location.

    The entry is external: replacing it never deletes data. Partitions that
    already exist on storage are discovered after the entry is created.
    """
    full = f"`{zone}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{zone}`")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {full} ({_ddl(schema)}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(f"{zone}.{name}")
    return f"{zone}.{name}"


def evolve_and_append(df: DataFrame, zone: str, name: str, path: str) -> None:
    """Append `df` to a catalogued Parquet table whose schema may lack some of its columns.

    New columns are added to the catalog entry first (older files read them as
    NULL). A column whose type differs from the table's is rejected before
    anything is written, so the table stays as it was.
    """
    spark = df.sparkSession
    full = f"`{zone}`.`{name}`"
    current = {f.name: f.dataType for f in spark.table(f"{zone}.{name}").schema.fields}
    changed = [f.name for f in df.schema.fields if f.name in current and f.dataType != current[f.name]]
    if changed:
        raise TypeError(f"cannot change the type of existing columns {changed} of {zone}.{name}")
    added = [f for f in df.schema.fields if f.name not in current]
    if added:
        spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({_ddl(T.StructType(added))})")
    order = list(current) + [f.name for f in added]
    aligned = df.select(*[df[c] if c in df.columns else _null_of(current[c], c) for c in order])
    aligned.write.mode("append").option("compression", "snappy").parquet(path)
    spark.sql(f"REFRESH TABLE {full}")


def _null_of(dtype: T.DataType, name: str):
    return F.lit(None).cast(dtype).alias(name)


def register_raw_tables(
    spark: SparkSession,
    paths: dict[str, str],
    fmt: str = "parquet",
    zone: str = "raw",
) -> DataFrame:
    """Register each raw landing in the catalog with its stored (or inferred) schema.

    Parquet keeps its schema in the files. CSV landings of the raw tables have the declared schema and
    are read as `read_raw` does; other CSV folders are sampled for types, as a crawler would. Returns one row per column: table_name, column_name,
    1-based position, Spark type name and nullability.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{zone}`")
    rows = []
    for table, path in paths.items():
        full = f"`{zone}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        if fmt == "parquet":
            spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
        else:
            known = table in RAW_SCHEMAS
            declared, inferred = (f"({_ddl(RAW_SCHEMAS[table])})", "") if known else ("", "inferSchema 'true', ")
            options = ", ".join(f"{name} '{value}'" for name, value in CSV_READ_OPTIONS.items())
            spark.sql(
                f"CREATE TABLE {full} {declared} USING csv OPTIONS (path '{path}', header 'true', {inferred}{options})"
            )
        for pos, field in enumerate(spark.table(f"{zone}.{table}").schema.fields, start=1):
            rows.append((table, field.name, pos, field.dataType.simpleString(), True))
    schema = "table_name string, column_name string, position int, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names (session-scoped temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
