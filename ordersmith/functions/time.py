"""Timestamps as they land: text without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only text shaped like yyyy-MM-dd HH:mm:ss is a timestamp; the cast then rejects
# impossible dates such as month 00.
_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a zone-less timestamp.

    Empty text, 'N/A', '0000-00-00 00:00:00' or anything else that is not a
    valid timestamp becomes NULL instead of failing the job. The value stays
    timestamp_ntz, so day counts do not depend on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar days from start's date to end's date; NULL if either is NULL."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))
