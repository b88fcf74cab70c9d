"""Audits on hand-built feeds with known violations, so an empty result cannot pass by accident."""

from __future__ import annotations

from carestar.plans import audits
from carestar.plans.star import QualityStar
from tests.golden import HOSPITALS, READMISSIONS, WAITS, golden_feeds, replace


def _feeds(spark):
    hospitals = HOSPITALS + [
        ("010001 ", "Alder Annex", "ATON ", "AA", "00001", "North", "Acute", "Private", "5"),  # same key, case variant
        (None, "Nameless", "Aton", "AA", "00009", "North", "Acute", "Private", "3"),
        ("010010", None, "Fton", "B" * 12, "00010", "East", "Acute", "Private", "4"),
    ]
    readmissions = READMISSIONS + [READMISSIONS[0], ("010001", "hybrid_hwr ", "Worse", "1e2", "13/31/2023")]
    return golden_feeds(spark, hospitals=hospitals, readmissions=readmissions, waits=WAITS)


def test_key_and_presence_checks(spark):
    feeds = _feeds(spark)
    dups = {(r["facility_id"], r["rows"]) for r in audits.duplicate_facility_ids(feeds).collect()}
    assert dups == {("010001", 2), (None, 1)}
    missing = {
        (r["table_name"], r["column_name"]): r["null_rows"] for r in audits.missing_required_fields(feeds).collect()
    }
    assert len(missing) == 7
    assert missing[("hospital_general", "facility_id")] == 1
    assert missing[("hospital_general", "facility_name")] == 1
    assert missing[("unplanned_visits", "measure_id")] == 0


def test_widths_and_orphans(spark):
    feeds = _feeds(spark)
    over = {(r["table_name"], r["column_name"]): (r["over_rows"], r["max_length"])
            for r in audits.overlong_feed_values(feeds).collect()}
    assert over[("hospital_general", "state")] == (1, 12)
    assert over[("hospital_general", "city_town")][0] == 0
    orphans = {(r["feed"], r["facility_id"], r["rows"]) for r in audits.orphan_observations(feeds).collect()}
    assert orphans == {("unplanned_visits", "999999", 1), ("timely_care", "999999", 1)}


def test_repeats_variants_and_dictionaries(spark):
    feeds = _feeds(spark)
    dup = {r["feed"]: tuple(r)[1:] for r in audits.duplicate_observations(feeds).collect()}
    assert dup["unplanned_visits"] == (11, 10, 1, 1)
    variants = {(r["column_name"], r["folded_value"]): (r["spellings"], r["rows"])
                for r in audits.text_variant_groups(feeds).collect()}
    assert variants[("city_town", "aton")] == (2, 4)
    kinds = {(r["feed"], r["score_text"]): (r["as_decimal"], r["as_int"], r["kind"])
             for r in audits.score_value_dictionary(feeds).collect()}
    assert kinds[("unplanned_visits", "1e2")] == (None, None, "invalid")
    assert kinds[("timely_care", "high")] == (None, None, "invalid")
    assert kinds[("unplanned_visits", "Not Available")][2] == "sentinel"
    dates = {r["end_date_text"]: (r["date_key"], r["in_calendar"]) for r in audits.end_date_dictionary(feeds).collect()}
    assert dates["13/31/2023"] == (20240101, True)
    assert dates["2024-06-30"] == (20240630, True)


def test_integrity_report_counts_without_failing(spark):
    feeds = _feeds(spark)
    star = QualityStar.from_feeds(feeds)
    report = {r["check_name"]: r["violations"] for r in audits.integrity_report(star, feeds).collect()}
    assert report == {
        "hospital_key": 3,
        "hospital_name_present": 1,
        "hospital_state_present": 0,
        "hospital_widths": 1,
        "readmission_facility_known": 1,
        "wait_facility_known": 1,
        "fact_date_in_calendar": 0,
    }


def test_dropped_and_fanout_audits(spark):
    star = QualityStar.from_feeds(golden_feeds(spark))
    dropped = {r["facility_id"]: tuple(r)[1:] for r in audits.dropped_observation_audit(star).collect()}
    assert dropped == {
        "010004": ("no city", 1, 1),
        "010005": ("no ownership type", 1, 0),
        "010007": ("no hospital type", 1, 0),
    }
    fanout = {r["facility_id"]: tuple(r)[1:] for r in audits.location_fanout_audit(star).collect()}
    assert fanout["010001"] == (2, 1, 1, 4)
    assert fanout["010005"] == (1, 1, 0, 0)


def test_fact_date_orphans_listed(spark):
    star = QualityStar.from_feeds(golden_feeds(spark, readmissions=replace(READMISSIONS, 0, 4, "01/01/2026")))
    rows = [tuple(r) for r in audits.fact_date_orphans(star).collect()]
    assert rows == [("Hybrid_HWR", "010001", 20260101, 2)]
