"""Scans of the seven raw landings with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersmith.schemas import RAW_SCHEMAS

RAW_TABLES = tuple(RAW_SCHEMAS)

# How landed CSV files are read: quoted text may hold line breaks and quotes, and outer spaces are data.
CSV_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def raw_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of a raw table under a landing root: `<root>/<table>.<fmt>`."""
    return f"{root.rstrip('/')}/{table}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{table}"


def read_raw(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    header: bool = True,
) -> DataFrame:
    """Scan one raw table with its declared schema.

    Parquet landings are read natively (column pruning and filter pushdown
    reach the scan). CSV landings are read with the declared schema and an
    explicit header setting, so a header line is never mistaken for data and
    no sampling pass infers types; an empty unquoted field is NULL. Quoted
    text may hold line breaks, so a CSV file is read by one task: land many
    files of moderate size, as `write_csv_landing` does.
    """
    schema = RAW_SCHEMAS[table]
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", header)
            .options(**CSV_READ_OPTIONS)
            .csv(path)
        )
    raise ValueError(f"unsupported raw format {fmt!r}")


def load_raw(spark: SparkSession, root: str, tables=RAW_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Scan several raw tables under one landing root, keyed by table name."""
    return {t: read_raw(spark, raw_path(root, t, fmt), t, fmt) for t in tables}
