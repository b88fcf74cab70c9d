"""Expected-result SQL (DuckDB dialect) stating what the analyses and audits return.

Each ``sql/<name>.sql`` body follows the shared ``sql/quality_fact.sql``
prefix, which computes the star literally: every fan-out row is materialised
by plain joins. The prefix reads the feeds as tables named ``hospital_general``,
``unplanned_visits``, ``timely_care`` and ``feed_files``. Tests run these
statements on DuckDB over the same Parquet files and compare results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

EXACT_LOCATION_PREDICATE = (
    "AND l.zip_f IS NOT DISTINCT FROM h.zip_f AND l.county_f IS NOT DISTINCT FROM h.county_f"
)


def quality_fact_prefix(location_match: str = "city_state") -> str:
    prefix = (SQL_DIR / "quality_fact.sql").read_text()
    if location_match == "exact":
        prefix = prefix.replace("/*EXACT_LOCATION*/", EXACT_LOCATION_PREDICATE)
    return prefix


# Bodies that read parsed feed lines; they follow the shared ``sql/feed_lines.sql`` fragment.
FEED_LINE_BODIES = {
    "stage_hospitals",
    "stage_readmissions",
    "stage_timely_care",
    "malformed_feed_lines",
    "feed_csv_ingest",
    "incremental_feed_load",
}


def expected_sql(body: str, location_match: str = "city_state") -> str:
    """The full statement for ``sql/<body>.sql`` over a fact built with ``location_match``."""
    parts = [quality_fact_prefix(location_match)]
    if body in FEED_LINE_BODIES:
        parts.append((SQL_DIR / "feed_lines.sql").read_text())
    parts.append((SQL_DIR / f"{body}.sql").read_text())
    return "\n".join(parts)
