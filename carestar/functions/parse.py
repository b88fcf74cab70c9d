"""Lenient parsing of feed text into typed values.

A value that does not parse becomes NULL; nothing raises. The rules:

* numbers: after trimming surrounding spaces, an integer is an optional sign
  and digits; a decimal may add one '.' and digits. Exponents, thousands
  separators, commas as decimal marks and words are not numbers. Decimals are
  rounded half away from zero to the target scale; values too large for the
  target type are NULL.
* dates: ``M/d/yyyy`` or ``yyyy-MM-dd`` naming a real calendar day.
* the feeds' sentinel ``Not Available`` (any case, surrounding spaces ignored)
  means missing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.functions.text import _col

# The feeds' marker for a value that was not reported.
SENTINEL = "Not Available"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_sentinel(c) -> Column:
    return F.lower(F.trim(_col(c))) == SENTINEL.lower()


def without_sentinel(c) -> Column:
    """The text itself, or NULL when it is the 'Not Available' sentinel."""
    c = _col(c)
    return F.when(~is_sentinel(c) | c.isNull(), c)


def parse_int(c) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_decimal(c, precision: int = 8, scale: int = 2) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_date(c) -> Column:
    t = F.trim(_col(c))
    return F.coalesce(
        F.when(t.rlike(MONTH_FIRST_PATTERN), F.try_to_date(t, "M/d/yyyy")),
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd")),
    )


def score_kind(c) -> Column:
    """'missing' (NULL or empty), 'sentinel', 'number' or 'invalid'."""
    c = _col(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit("missing"))
        .when(is_sentinel(c), F.lit("sentinel"))
        .when(F.trim(c).rlike(DECIMAL_PATTERN), F.lit("number"))
        .otherwise(F.lit("invalid"))
    )
