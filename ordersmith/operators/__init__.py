"""Table-agnostic building blocks; every one takes column names as arguments."""

from ordersmith.operators.aggregates import cap, differs, reconcile, total_by
from ordersmith.operators.basic import (
    conform,
    fill_defaults,
    keep_above,
    keep_allowed,
    require,
)
from ordersmith.operators.dedupe import drop_exact_duplicates, keep_first
from ordersmith.operators.joins import checked_broadcast, enrich, likely_matching, matching, orphans

__all__ = [
    "cap",
    "checked_broadcast",
    "differs",
    "conform",
    "drop_exact_duplicates",
    "enrich",
    "fill_defaults",
    "keep_above",
    "keep_allowed",
    "keep_first",
    "likely_matching",
    "matching",
    "orphans",
    "reconcile",
    "require",
    "total_by",
]
