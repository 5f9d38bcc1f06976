"""Parquet tables that change from one whole version to the next.

A table is cut into parts by the values of one column. A change writes the new content of the
parts that it touches into a folder of its own, and then adds a version: a list of all parts, each
with the folder that holds it. The list is a single file, which Spark's committer moves into place
as the last step. So readers see the version before or the one after, whenever a change stops; what
an unfinished change left behind belongs to no version. Earlier versions stay readable.

One writer changes a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The column that tells the part of a row; every versioned table stores it.
PART = "table_part"
_LISTED = "version long, folders map<string,string>"


def listed_parts(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[str, str]]:
    """Number of a version (by default the latest) and the folder of each of its parts; (0, {}) before the first.

    The list names every part, so a table should have thousands of parts at most.
    """
    try:
        lists = spark.read.schema(_LISTED).json(f"{path}/versions").drop("list")
    except AnalysisException:  # no version has been written yet
        return 0, {}
    wanted = lists if version is None else lists.where(F.col("version") == version)
    number, folders = wanted.agg(F.max("version"), F.max_by("folders", "version")).first()
    if version and number is None:
        raise ValueError(f"{path} has no version {version}")
    return number or 0, {part: f"{path}/{folder}" for part, folder in (folders or {}).items()}


def read_parts(spark: SparkSession, folders: dict[str, str], schema: T.StructType, parts: Iterable[str] | None = None) -> DataFrame:
    """The rows of the given parts (by default of all), with the column `PART`. Nothing else is read."""
    full = T.StructType([*schema.fields, T.StructField(PART, T.StringType())])
    chosen = [f"{folders[p]}/part={p}" for p in (folders if parts is None else parts) if p in folders]
    return spark.read.schema(full).parquet(*chosen) if chosen else spark.createDataFrame([], full)


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """A version of the table as it was written, by default the latest one."""
    return read_parts(spark, listed_parts(spark, path, version)[1], schema).drop(PART)


def write_version(content: DataFrame, path: str, touched: Iterable[str], before: tuple[int, dict[str, str]], filled: bool = False) -> int:
    """Make `content` the whole content of the touched parts and return the new version's number.

    `before` is the version that the content was computed from. A touched part without rows is
    gone from the new version; `filled` says that each of them has some, which saves a look.
    """
    spark = content.sparkSession
    folder = f"{path}/parts/{uuid.uuid4().hex}"
    # Each part is written by few tasks, and a large one by several.
    content.hint("rebalance", F.col(PART)).withColumn("part", F.col(PART)).write.partitionBy("part").parquet(folder)
    written = touched if filled else [r[0] for r in spark.read.schema("part string").parquet(folder).distinct().collect()]
    number, folders = before
    folders = {p: f for p, f in folders.items() if p not in set(touched)} | dict.fromkeys(written, folder)
    rows = [(number + 1, {p: f.removeprefix(f"{path}/") for p, f in sorted(folders.items())})]
    # Each list has a folder of its own: in a shared one, Spark would later commit what a stopped write left there.
    spark.createDataFrame(rows, _LISTED).coalesce(1).write.json(f"{path}/versions/list={uuid.uuid4().hex}")
    return number + 1
