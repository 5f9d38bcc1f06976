"""Aggregates and reconciliation over exact amounts, and a repeatable row cap."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.money import CENTS, cents


def total_by(df: DataFrame, key: str, amount: str, alias: str = "total") -> DataFrame:
    """Exact sum in cents of `amount` per `key` (a decimal column); NULL amounts are skipped.

    Partial sums are taken per task before the shuffle, so a key carrying a
    large share of the rows costs one partial row per task.
    """
    return df.groupBy(key).agg(F.sum(cents(amount)).alias(alias))


def differs(a: Column, b: Column, tolerance: float) -> Column:
    """True when two exact amounts differ by more than `tolerance` (compared in cents)."""
    return F.abs(a - b) > F.lit(Decimal(str(tolerance))).cast(CENTS)


def reconcile(left: DataFrame, right: DataFrame, on: str, a: str, b: str, tolerance: float) -> DataFrame:
    """Keys present in both totals whose amounts differ by more than the tolerance.

    Both sides are per-key aggregates, already hash-partitioned on the key, so
    the join adds no shuffle. Rows with a NULL `a` are not compared.
    """
    joined = left.where(F.col(a).isNotNull()).join(right, on, "inner")
    return joined.where(differs(F.col(a), F.col(b), tolerance)).withColumn(
        "difference", F.abs(F.col(a) - F.col(b))
    )


def cap(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first `n` rows by `order_by` (ascending, NULLs last): a repeatable sample cap.

    Planned as a per-partition top-n and a merge of at most n rows per
    partition; meant for trial runs with small n.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
