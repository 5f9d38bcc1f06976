"""Projection and row filters shared by the cleaners."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.money import nan_to_null


def conform(df: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and cast by a mapping of (source, target, type).

    Columns not listed are dropped. A value that does not convert becomes NULL
    rather than failing the job, and NaN in a double column becomes NULL.
    """
    cols = []
    for source, target, dtype in mapping:
        c = F.col(source).try_cast(dtype)
        if dtype == "double":
            c = nan_to_null(c)
        cols.append(c.alias(target))
    return df.select(*cols)


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with NULL in any of the given columns."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_above(df: DataFrame, col: str, bound: float, inclusive: bool = True) -> DataFrame:
    """Keep rows whose value is above the bound (or equal, when inclusive); NULL fails."""
    c = F.col(col)
    return df.where(c >= bound if inclusive else c > bound)


def keep_allowed(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose value is in the allow-list; NULL fails."""
    return df.where(F.col(col).isin(list(values)))


def fill_defaults(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL by a constant per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})
