"""Deduplication: keep one row per key, or drop exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_first_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first by `order_by`, ascending, NULLs last.

    Strings compare by code point, so the survivor does not depend on file
    order or partitioning. Spark plans `row_number() = 1` with a partial
    WindowGroupLimit before the shuffle, so each map task sends at most one
    row per key: a key that holds a large share of the rows (a reseller's
    many accounts) is cut down before it reaches a single reducer.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(
        *[F.col(c).asc_nulls_last() for c in order_by]
    )
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column appear once (a hash aggregate with map-side combine)."""
    return df.distinct()
