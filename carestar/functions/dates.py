"""Calendar keys.

Facts refer to the date dimension through an integer ``yyyymmdd`` key. An
observation without a usable period end date is filed under a default day.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.functions.text import _col

# Calendar bounds of the date dimension and the key used when a date is missing.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
DEFAULT_DATE_KEY = 20240101


def date_key(d) -> Column:
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def keyed_date(d, default_key: int = DEFAULT_DATE_KEY) -> Column:
    """Date key of a parsed date, or the default key when the date is NULL."""
    return F.coalesce(date_key(d), F.lit(default_key))


def in_calendar(key, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True when a date key names a day of the contiguous calendar [start, end]."""
    key = _col(key)
    day = F.try_to_date(key.cast("string"), "yyyyMMdd")
    return day.isNotNull() & (day >= F.lit(start)) & (day <= F.lit(end))
