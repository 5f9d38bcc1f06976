"""Joins used by the checks and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when a count proves it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 100_000

# Places in the bitmap of `likely_matching`: 2 MB, however many keys there are.
KEY_PLACES = 1 << 24


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast only if it has at most `max_rows` rows.

    The check reads at most max_rows + 1 rows. Beyond the bound the frame is
    returned unmarked and Spark plans a shuffled join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def orphans(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Rows of `child` whose key matches no row of `parent` (NULL never matches).

    A left anti join: only the parent's key column is read, and no parent row
    is multiplied into the result.
    """
    parent_on = parent_on or on
    keys = parent.select(F.col(parent_on).alias("__parent_key"))
    return child.join(keys, child[on] == keys["__parent_key"], "left_anti")


def matching(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Rows of `child` whose key matches at least one row of `parent`, each once (left semi join)."""
    parent_on = parent_on or on
    keys = parent.select(F.col(parent_on).alias("__parent_key"))
    return child.join(keys, child[on] == keys["__parent_key"], "left_semi")


def enrich(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Inner join to a lookup, keeping one copy of the key column."""
    return df.join(lookup, on, "inner")


def likely_matching(rows: DataFrame, keys: DataFrame, on: str, keys_on: str | None = None) -> DataFrame:
    """Every row of `rows` whose key is among `keys`, and few others; an exact join should follow.

    The keys are hashed into a bitmap of at most 2 MB, which goes to where the rows are read. So a large
    table can be searched for a batch's keys without shuffling it or collecting the keys.
    """
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(KEY_PLACES)) + 1
    marked = keys.select(place(keys_on or on).alias("__place")).groupBy(F.bitmap_bucket_number("__place").alias("__bucket"))
    bitmap = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("__place")).alias("__bits"))
    at = F.bitmap_bit_position(place(on))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(place(on)) == F.col("__bucket"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)
