"""Column expressions: money in exact cents, text normalisation, timestamps."""

from ordersmith.functions.money import cents, money_sum, nan_to_null, to_money
from ordersmith.functions.text import city_key, remove_spaces, trim_spaces
from ordersmith.functions.time import day_diff, parse_timestamp

__all__ = [
    "cents",
    "city_key",
    "day_diff",
    "money_sum",
    "nan_to_null",
    "parse_timestamp",
    "remove_spaces",
    "to_money",
    "trim_spaces",
]
