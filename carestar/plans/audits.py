"""Data-quality audits of the feeds and the warehouse load.

They report what the load checks and drops instead of failing: key and
presence checks, widths, orphans, calendar references, repeated rows, text
spelling variants, score and date parsing, and where the location fan-out
multiplies or loses observations. Each is one or two aggregation passes; the
grouping keys are either low-cardinality (feed, measure, column) or reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions import (
    fold,
    in_calendar,
    is_sentinel,
    keyed_date,
    parse_date,
    parse_decimal,
    parse_int,
    score_kind,
)
from carestar.operators.integrity import duplicate_keys, null_counts, overlong_values, unmatched_rows
from carestar.plans import ods
from carestar.plans.dimensions import calendar_rows, folded_name
from carestar.plans.star import QualityStar
from carestar.sources.feeds import Feeds

# Feed columns whose width the typed warehouse column limits, in characters.
FEED_WIDTHS = {
    "hospital_general": {
        "facility_id": 50,
        "facility_name": 200,
        "city_town": 100,
        "state": 10,
        "zip_code": 20,
        "county_parish": 100,
        "hospital_type": 100,
        "hospital_ownership": 150,
    },
    "unplanned_visits": {"facility_id": 50, "measure_id": 50, "compared_to_national": 100},
    "timely_care": {"facility_id": 50, "measure_id": 50},
}

# Columns that may never be NULL in each feed.
FEED_REQUIRED = {
    "hospital_general": ["facility_id", "facility_name", "state"],
    "unplanned_visits": ["facility_id", "measure_id"],
    "timely_care": ["facility_id", "measure_id"],
}

# Hospital attributes that the warehouse groups on, so spelling variants merge there.
VARIANT_COLUMNS = ["city_town", "state", "county_parish", "hospital_type", "hospital_ownership"]

# Feeds of the kept measures: (feed name, measure code).
KEPT_MEASURES = [("unplanned_visits", ods.READMISSION_MEASURE), ("timely_care", ods.WAIT_MEASURE)]


def _feed(feeds: Feeds, name: str) -> DataFrame:
    return getattr(feeds, name)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_facility_ids(feeds: Feeds) -> DataFrame:
    """Hospital feed facility ids (case and trailing spaces ignored) that repeat, plus NULL ids."""
    return duplicate_keys(feeds.hospital_general, "facility_id")


def missing_required_fields(feeds: Feeds) -> DataFrame:
    """NULL rows of every required feed column; all seven (table, column) rows are present."""
    return _union_all(
        [null_counts(_feed(feeds, t), t, cols) for t, cols in FEED_REQUIRED.items()]
    )


def overlong_feed_values(feeds: Feeds) -> DataFrame:
    """Per checked feed column: rows wider than the typed column and the longest value."""
    return _union_all(
        [overlong_values(_feed(feeds, t), t, widths) for t, widths in FEED_WIDTHS.items()]
    )


def orphan_observations(feeds: Feeds) -> DataFrame:
    """Kept-measure observations whose facility is not in the hospital feed, per feed and facility text."""
    frames = []
    for feed, measure in KEPT_MEASURES:
        rows = ods.measure_rows(_feed(feeds, feed), measure)
        orphans = unmatched_rows(rows, "facility_id", feeds.hospital_general, "facility_id")
        frames.append(
            orphans.groupBy("facility_id").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(feed).alias("feed"), "facility_id", "rows"
            )
        )
    return _union_all(frames)


def duplicate_observations(feeds: Feeds) -> DataFrame:
    """Exact repeated rows (all columns equal, NULL equal to NULL) in the two observation feeds."""
    frames = []
    for feed in ("unplanned_visits", "timely_care"):
        df = _feed(feeds, feed)
        # map-side partial aggregation collapses copies before the shuffle
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(
            groups.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("copies") > 1).cast("bigint").alias("repeated_groups"),
            ).select(
                F.lit(feed).alias("feed"),
                "rows",
                "distinct_rows",
                "repeated_groups",
                (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )
    return _union_all(frames)


def text_variant_groups(feeds: Feeds) -> DataFrame:
    """Hospital attribute values spelled several ways that differ only in case or trailing spaces."""
    values = feeds.hospital_general.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in VARIANT_COLUMNS
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    # two levels instead of a distinct count: spellings first, then their groups
    spellings = values.groupBy("column_name", fold("value").alias("folded_value"), "value").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    groups = spellings.groupBy("column_name", "folded_value").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_rows").alias("rows"),
    )
    return groups.where(F.col("spellings") >= 2)


def _scores(feeds: Feeds) -> DataFrame:
    return feeds.unplanned_visits.select(
        F.lit("unplanned_visits").alias("feed"), "measure_id", "facility_id", "score"
    ).unionByName(
        feeds.timely_care.select(F.lit("timely_care").alias("feed"), "measure_id", "facility_id", "score")
    )


def measure_profile(feeds: Feeds) -> DataFrame:
    """Per feed and exact measure code: rows, hospitals and score kinds.

    Kinds: numeric, sentinel, missing and invalid; they sum to the rows.
    """
    rows = _scores(feeds).withColumn("kind", score_kind("score"))
    # two levels instead of a distinct count: per facility first, then per measure
    per_facility = rows.groupBy("feed", "measure_id", fold("facility_id").alias("_fac")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col("kind") == kind).alias(f"_{kind}") for kind in ("number", "sentinel", "missing", "invalid")],
    )
    return per_facility.groupBy("feed", "measure_id").agg(
        F.sum("_rows").alias("rows"),
        F.count("_fac").alias("hospitals"),
        F.sum("_number").alias("numeric_rows"),
        F.sum("_sentinel").alias("sentinel_rows"),
        F.sum("_missing").alias("missing_rows"),
        F.sum("_invalid").alias("invalid_rows"),
    )


def score_value_dictionary(feeds: Feeds) -> DataFrame:
    """How every distinct raw score text reads as a decimal rate and as integer minutes."""
    texts = _scores(feeds).groupBy("feed", F.col("score").alias("score_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    as_decimal = parse_decimal("score_text", 8, 2)
    return texts.select(
        "feed",
        "score_text",
        "rows",
        as_decimal.alias("as_decimal"),
        parse_int("score_text").alias("as_int"),
        F.when(F.col("score_text").isNull() | (F.col("score_text") == ""), F.lit("missing"))
        .when(is_sentinel("score_text"), F.lit("sentinel"))
        .when(as_decimal.isNotNull(), F.lit("number"))
        .otherwise(F.lit("invalid"))
        .alias("kind"),
    )


def end_date_dictionary(feeds: Feeds) -> DataFrame:
    """How every distinct raw end_date text parses, its calendar key, and whether the key is in the calendar."""
    dates = feeds.unplanned_visits.select("end_date").unionByName(feeds.timely_care.select("end_date"))
    texts = dates.groupBy(F.col("end_date").alias("end_date_text")).agg(F.count(F.lit(1)).alias("rows"))
    parsed = texts.withColumn("parsed_date", parse_date("end_date_text"))
    keyed = parsed.withColumn("date_key", keyed_date("parsed_date").cast("int"))
    return keyed.select(
        "end_date_text", "rows", "parsed_date", "date_key", in_calendar("date_key").alias("in_calendar")
    )


def calendar_from_data(star: QualityStar) -> DataFrame:
    """Calendar from the earliest to the latest parsed period end of the kept observations."""
    ends = star.ods_readmissions().select("end_date").unionByName(star.ods_wait_times().select("end_date"))
    bounds = ends.agg(F.min("end_date").alias("start"), F.max("end_date").alias("end"))
    return calendar_rows(bounds)


def _ods_counts(star: QualityStar) -> DataFrame:
    """Per folded known facility: ODS readmission and wait rows, repeats included.

    Rows are counted before the known facilities are picked, so no shuffle carries raw rows.
    """
    known = star.hospitals.select(fold("facility_id").alias("fac_f"))
    r, w = (
        rows.groupBy(fold("facility_id").alias("fac_f")).agg(F.count(F.lit(1)).alias(name))
        .join(known, "fac_f", "left_semi")
        for rows, name in ((star.readmission_rows, "readmission_rows"), (star.wait_rows, "wait_rows"))
    )
    return r.join(w, "fac_f", "full_outer").select(
        "fac_f",
        F.coalesce("readmission_rows", F.lit(0)).cast("bigint").alias("readmission_rows"),
        F.coalesce("wait_rows", F.lit(0)).cast("bigint").alias("wait_rows"),
    )


def location_fanout_audit(star: QualityStar) -> DataFrame:
    """Per hospital with a city: location rows its city and state match and the fact rows that makes."""
    city_state = star.with_location_match("city_state")
    h = star.hospitals.where(F.col("city").isNotNull()).select(
        fold("facility_id").alias("fac_f"),
        "facility_id",
        fold("city").alias("city_f"),
        fold("state").alias("state_f"),
        (F.col("hospital_type").isNotNull() & F.col("ownership_type").isNotNull()).alias("owned"),
    )
    per_city = city_state.dim_location.groupBy(
        F.col(folded_name("city")).alias("city_f"), F.col(folded_name("state")).alias("state_f")
    ).agg(F.count(F.lit(1)).alias("location_rows"))
    owned = city_state.hospital_profile.select("fac_f", F.lit(True).alias("matched"))
    rows = (
        h.join(per_city, ["city_f", "state_f"])
        .join(_ods_counts(star), "fac_f", "left")
        .join(owned, "fac_f", "left")
    )
    r = F.coalesce("readmission_rows", F.lit(0)).cast("bigint")
    w = F.coalesce("wait_rows", F.lit(0)).cast("bigint")
    return rows.select(
        "facility_id",
        F.col("location_rows").cast("bigint").alias("location_rows"),
        r.alias("readmission_rows"),
        w.alias("wait_rows"),
        F.when(F.col("matched"), F.col("location_rows") * (r + w)).otherwise(F.lit(0)).cast("bigint").alias(
            "fact_rows"
        ),
    )


def dropped_observation_audit(star: QualityStar) -> DataFrame:
    """Hospitals whose ODS observations never reach the fact because city, type or ownership is missing."""
    h = star.hospitals.select(
        fold("facility_id").alias("fac_f"),
        "facility_id",
        F.when(F.col("city").isNull(), F.lit("no city"))
        .when(F.col("hospital_type").isNull(), F.lit("no hospital type"))
        .when(F.col("ownership_type").isNull(), F.lit("no ownership type"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    counts = _ods_counts(star).where((F.col("readmission_rows") + F.col("wait_rows")) > 0)
    return h.join(counts, "fac_f").select("facility_id", "reason", "readmission_rows", "wait_rows")


def integrity_report(star: QualityStar, feeds: Feeds) -> DataFrame:
    """Every load check with its number of violating rows (seven rows, 0 when clean), without failing."""
    known = []
    for check, (feed, measure) in zip(
        ["readmission_facility_known", "wait_facility_known"], KEPT_MEASURES
    ):
        rows = ods.measure_rows(_feed(feeds, feed), measure)
        orphans = unmatched_rows(rows, "facility_id", feeds.hospital_general, "facility_id")
        known.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(check).alias("check_name"), "violations"
            )
        )
    return _union_all([star.hospital_checks(), *known, star.calendar_check()])


def fact_date_orphans(star: QualityStar) -> DataFrame:
    """Fact rows, per (measure_id, facility_id, date_key), whose date key is not in the calendar."""
    return star.fact_date_orphans().groupBy("measure_id", "facility_id", "date_key").agg(
        F.sum("fact_rows").cast("bigint").alias("fact_rows")
    )


__all__ = [
    "duplicate_facility_ids",
    "missing_required_fields",
    "overlong_feed_values",
    "orphan_observations",
    "duplicate_observations",
    "text_variant_groups",
    "measure_profile",
    "score_value_dictionary",
    "end_date_dictionary",
    "calendar_from_data",
    "location_fanout_audit",
    "dropped_observation_audit",
    "integrity_report",
    "fact_date_orphans",
]
