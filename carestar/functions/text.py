"""Text comparison rules.

Feeds spell the same city, type or identifier with different letter case and
trailing spaces. Everything that compares, joins, groups or deduplicates text
does so on the folded value: lower-cased, trailing spaces removed. Displayed
values stay as delivered; a group shows its smallest spelling by code point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c) -> Column:
    """Comparison key that ignores letter case and trailing spaces (NULL stays NULL)."""
    return F.lower(F.rtrim(_col(c)))


def mentions_worse(c) -> Column:
    """True when a national comparison text contains 'worse' in any letter case."""
    return F.lower(_col(c)).contains("worse")
