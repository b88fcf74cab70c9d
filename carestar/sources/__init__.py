"""Feed schemas, readers and CSV line parsing."""

from carestar.sources.feeds import (
    FEED_COLUMNS,
    HOSPITAL_COLUMNS,
    READMISSION_COLUMNS,
    TIMELY_CARE_COLUMNS,
    Feeds,
    feed_schema,
    read_feed,
    read_feed_csv,
)

__all__ = [
    "FEED_COLUMNS",
    "HOSPITAL_COLUMNS",
    "READMISSION_COLUMNS",
    "TIMELY_CARE_COLUMNS",
    "Feeds",
    "feed_schema",
    "read_feed",
    "read_feed_csv",
]
