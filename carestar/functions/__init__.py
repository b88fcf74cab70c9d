"""Column expressions used across the warehouse jobs; all are built-in Spark expressions."""

from carestar.functions.text import fold, mentions_worse
from carestar.functions.parse import (
    is_sentinel,
    parse_date,
    parse_decimal,
    parse_int,
    score_kind,
    without_sentinel,
)
from carestar.functions.dates import date_key, in_calendar, keyed_date
from carestar.functions.means import rounded_mean, rounded_ratio

__all__ = [
    "fold",
    "mentions_worse",
    "is_sentinel",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "score_kind",
    "without_sentinel",
    "date_key",
    "in_calendar",
    "keyed_date",
    "rounded_mean",
    "rounded_ratio",
]
