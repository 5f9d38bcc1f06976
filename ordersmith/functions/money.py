"""Money arithmetic that does not depend on row order.

Amounts land as doubles. Summing doubles gives results that change with the
order in which partitions are combined, and a one-cent comparison on doubles
misfires. Every amount is therefore taken as an exact decimal in cents before
it is summed or compared, and only the final figure is turned back into a
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two decimal places; 18 digits hold any single amount the marketplace moves,
# and a SUM widens the precision by itself.
CENTS = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def cents(c: Column | str) -> Column:
    """The amount as an exact decimal with 2 places, halves rounded away from zero.

    NaN and values beyond the decimal's range become NULL instead of failing.
    """
    return nan_to_null(c).try_cast(CENTS)


def money_sum(c: Column | str) -> Column:
    """Exact sum in cents of a double column (NULLs skipped), as a decimal."""
    return F.sum(cents(c))


def to_money(c: Column | str) -> Column:
    """Report an exact decimal amount as a double."""
    return _col(c).cast("double")
