"""Reading raw landings and clean tables, writing tables, and the catalog."""

from ordersmith.sources.catalog import (
    evolve_and_append,
    register_raw_tables,
    register_table,
    register_views,
)
from ordersmith.sources.raw import RAW_TABLES, load_raw, read_raw
from ordersmith.sources.tables import read_table, table_path, write_table

__all__ = [
    "RAW_TABLES",
    "evolve_and_append",
    "load_raw",
    "read_raw",
    "read_table",
    "register_raw_tables",
    "register_table",
    "register_views",
    "table_path",
    "write_table",
]
