"""The quality star, resolved at hospital grain.

Every fact row is an observation resolved to its hospital, a location row and
an ownership row. Location rows are distinct on (city, state, ZIP, county) but
the default load matches them on city and state only, so an observation in a
city with k location rows becomes k fact rows ("city_state" matching). The
"exact" matching also compares ZIP and county (NULL matching NULL) and yields
one fact row per surviving observation. A hospital without a city, a type or
an ownership matches nothing: its observations never reach the fact.

Because k depends only on the hospital, analyses never need the multiplied
rows: ``hospital_profile`` carries k as ``fan_out`` at hospital grain, and an
observation stands for ``fan_out`` fact rows. Aggregations first reduce the
observations per facility (map-side partial aggregation collapses a facility
holding a large share of the rows), join the small per-facility result to the
profile and weight by ``fan_out``. Row-level outputs (the fact itself, outlier
listings) expand through ``hospital_resolution`` with ``resolve_rows``, which
splits facilities holding very many rows over several join tasks.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions import fold, in_calendar, keyed_date
from carestar.functions.dates import CALENDAR_END, CALENDAR_START, DEFAULT_DATE_KEY
from carestar.operators.integrity import IntegrityError, enforce, text_length
from carestar.plans import ods
from carestar.plans.dimensions import (
    LOCATION_COLUMNS,
    MEASURES,
    OWNERSHIP_COLUMNS,
    folded_name,
    location_dimension,
    ownership_dimension,
)
from carestar.sources.feeds import Feeds

LOCATION_MATCHES = ("city_state", "exact")

# Keys of the dimensions that depend on the hospital alone.
HOSPITAL_KEYS = ["hospital_key", "location_key", "ownership_key"]

# A facility with more observation rows than this is split over several join tasks.
DEFAULT_HOT_ROWS = 5_000_000


class QualityStar:
    """Typed hospitals and observations plus the rules that turn them into fact rows.

    ``readmission_rows`` and ``wait_rows`` are the typed rows of the kept
    measures; they may still include unknown facilities, which every fact
    resolution drops by its join to the hospital profile.
    """

    def __init__(
        self,
        hospitals: DataFrame,
        readmission_rows: DataFrame,
        wait_rows: DataFrame,
        location_match: str = "city_state",
        calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
        default_date_key: int = DEFAULT_DATE_KEY,
        hot_rows: int = DEFAULT_HOT_ROWS,
        feeds: Feeds | None = None,
    ):
        if location_match not in LOCATION_MATCHES:
            raise ValueError(f"location_match must be one of {LOCATION_MATCHES}")
        self.hospitals = hospitals
        self.readmission_rows = readmission_rows
        self.wait_rows = wait_rows
        self.location_match = location_match
        self.calendar = calendar
        self.default_date_key = default_date_key
        self.hot_rows = hot_rows
        self.feeds = feeds

    @classmethod
    def from_feeds(cls, feeds: Feeds, location_match: str = "city_state", **kwargs) -> "QualityStar":
        hospitals = ods.clean_hospitals(feeds.hospital_general)
        readmissions = ods.typed_readmissions(feeds.unplanned_visits)
        waits = ods.typed_wait_times(feeds.timely_care)
        return cls(hospitals, readmissions, waits, location_match, feeds=feeds, **kwargs)

    @classmethod
    def from_ods(
        cls, hospitals: DataFrame, readmissions: DataFrame, wait_times: DataFrame,
        location_match: str = "city_state", **kwargs,
    ) -> "QualityStar":
        """A star over already cleaned, typed tables (for example a published warehouse's ODS tables)."""
        return cls(
            hospitals.select(*ods.HOSPITAL_COLUMNS),
            readmissions.select("facility_id", "measure_id", "compared_to_national", "score", "end_date"),
            wait_times.select("facility_id", "measure_id", "wait_time_minutes", "end_date"),
            location_match,
            **kwargs,
        )

    def with_location_match(self, location_match: str) -> "QualityStar":
        return QualityStar(
            self.hospitals, self.readmission_rows, self.wait_rows, location_match,
            self.calendar, self.default_date_key, self.hot_rows, self.feeds,
        )

    # ODS tables -----------------------------------------------------------------

    def ods_readmissions(self) -> DataFrame:
        return ods.known_facility_rows(self.readmission_rows, self.hospitals)

    def ods_wait_times(self) -> DataFrame:
        return ods.known_facility_rows(self.wait_rows, self.hospitals)

    # Dimensions -----------------------------------------------------------------

    @cached_property
    def dim_location(self) -> DataFrame:
        return location_dimension(self.hospitals)

    @cached_property
    def dim_ownership(self) -> DataFrame:
        return ownership_dimension(self.hospitals)

    def _folded_hospitals(self) -> DataFrame:
        return self.hospitals.select(
            fold("facility_id").alias("fac_f"),
            "facility_id",
            "facility_name",
            "overall_rating",
            *[fold(c).alias(folded_name(c)) for c in LOCATION_COLUMNS + OWNERSHIP_COLUMNS],
        )

    def _location_condition(self, h: DataFrame, loc: DataFrame) -> Column:
        cond = (h[folded_name("city")] == loc["l_city_folded"]) & (
            h[folded_name("state")] == loc["l_state_folded"]
        )
        if self.location_match == "exact":
            cond = (
                cond
                & h[folded_name("zip_code")].eqNullSafe(loc["l_zip_code_folded"])
                & h[folded_name("county")].eqNullSafe(loc["l_county_folded"])
            )
        return cond

    def _prefixed_locations(self) -> DataFrame:
        return self.dim_location.select(
            *[F.col(folded_name(c)).alias("l_" + folded_name(c)) for c in LOCATION_COLUMNS],
            *LOCATION_COLUMNS,
        )

    @cached_property
    def hospital_profile(self) -> DataFrame:
        """One row per hospital that reaches the fact.

        Columns: fac_f, facility_id, facility_name, overall_rating,
        hospital_type and ownership_type (the ownership row's spellings) and
        fan_out, the number of fact rows each of its observations becomes.
        """
        h = self._folded_hospitals()
        own = self.dim_ownership.select(
            F.col(folded_name("hospital_type")).alias("o_type"),
            F.col(folded_name("ownership_type")).alias("o_owner"),
            "hospital_type",
            "ownership_type",
        )
        owned = h.join(
            own,
            (h[folded_name("hospital_type")] == own["o_type"])
            & (h[folded_name("ownership_type")] == own["o_owner"]),
        )
        columns = ["fac_f", "facility_id", "facility_name", "overall_rating", "hospital_type", "ownership_type"]
        loc = self._prefixed_locations()
        if self.location_match == "city_state":
            # k location rows per (city, state): count them once instead of joining every row
            counts = loc.groupBy("l_city_folded", "l_state_folded").agg(F.count(F.lit(1)).alias("fan_out"))
            return owned.join(counts, self._location_condition(owned, counts)).select(*columns, "fan_out")
        # location rows are unique on all four folded columns: exactly one match
        keys = loc.select(*[c for c in loc.columns if c.startswith("l_")])
        return owned.join(keys, self._location_condition(owned, keys)).select(
            *columns, F.lit(1).cast("bigint").alias("fan_out")
        )

    @cached_property
    def hospital_locations(self) -> DataFrame:
        """(fac_f, city, state, zip_code, county) for every location row a hospital matches."""
        h = self._folded_hospitals()
        loc = self._prefixed_locations()
        return h.join(loc, self._location_condition(h, loc)).select(
            "fac_f", *[loc[c] for c in LOCATION_COLUMNS]
        )

    @cached_property
    def hospital_resolution(self) -> DataFrame:
        """Hospital profile times matching location rows: fan_out rows per hospital."""
        return self.hospital_profile.join(self.hospital_locations, "fac_f")

    def keyed_resolution(self, hospitals: DataFrame, locations: DataFrame, ownerships: DataFrame) -> DataFrame:
        """``hospital_resolution`` with the keys of the numbered dimension rows that each row refers to.

        Keys are looked up at hospital grain, before observations are joined.
        """
        rows = self.hospital_resolution
        for dimension, key, columns in [
            (hospitals, "hospital_key", ["facility_id"]),
            (locations, "location_key", LOCATION_COLUMNS),
            (ownerships, "ownership_key", OWNERSHIP_COLUMNS),
        ]:
            named = dimension.select(key, *[F.col(c).alias(f"_{c}") for c in columns])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
            rows = rows.join(named, same, "left").drop(*[f"_{c}" for c in columns])
        return rows

    # Observations ---------------------------------------------------------------

    def readmission_obs(self, rows: DataFrame | None = None) -> DataFrame:
        """Typed readmission rows (default: the star's own) with the folded facility and the date key."""
        rows = self.readmission_rows if rows is None else rows
        return rows.select(
            fold("facility_id").alias("fac_f"),
            keyed_date("end_date", self.default_date_key).alias("date_key"),
            F.col("score").alias("decimal_score"),
            "compared_to_national",
        )

    def wait_obs(self, rows: DataFrame | None = None) -> DataFrame:
        """Typed wait-time rows (default: the star's own) with the folded facility and the date key."""
        rows = self.wait_rows if rows is None else rows
        return rows.select(
            fold("facility_id").alias("fac_f"),
            keyed_date("end_date", self.default_date_key).alias("date_key"),
            F.col("wait_time_minutes").alias("integer_score"),
        )

    # Fact rows ------------------------------------------------------------------

    def resolve_rows(
        self, obs: DataFrame, resolution: DataFrame | None = None, copies: str | None = None
    ) -> DataFrame:
        """Join observation rows to hospital-grain rows on ``fac_f``, splitting hot facilities and copies.

        Identical observation rows are first collapsed to one row with a copy
        count (combined map-side), and a large group of copies is cut into
        chunks of at most ``hot_rows`` copies. A facility with more than
        ``hot_rows`` rows is hot: its chunks are spread over
        ``ceil(rows / hot_rows)`` salts by a hash of their content and chunk
        number, and its hospital rows are repeated once per salt. The hot
        table holds at most total_rows / hot_rows entries, a bound that makes
        broadcasting it safe. After the join each chunk expands back into its
        copies, unless ``copies`` names a column to carry the count instead.
        Every step is deterministic, so recomputed tasks agree.
        """
        resolution = self.hospital_resolution if resolution is None else resolution
        columns = obs.columns
        chunk = self.hot_rows
        counted = obs.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        hot = (
            counted.groupBy("fac_f")
            .agg(F.sum("_copies").alias("_rows"))
            .where(F.col("_rows") > self.hot_rows)
            .select("fac_f", F.ceil(F.col("_rows") / self.hot_rows).cast("int").alias("_salts"))
        )
        hot = F.broadcast(hot)
        salts = F.coalesce(F.col("_salts"), F.lit(1))
        chunks = counted.select(
            *columns,
            "_copies",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_copies") / chunk) - 1)).alias("_chunk"),
        )
        salted = chunks.join(hot, "fac_f", "left").select(
            *columns,
            F.least(F.lit(chunk).cast("bigint"), F.col("_copies") - F.col("_chunk") * chunk).alias("_n"),
            F.pmod(F.xxhash64(*columns, "_chunk"), salts).cast("int").alias("_salt"),
        )
        repeated = resolution.join(hot, "fac_f", "left").select(
            *resolution.columns, F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt")
        )
        joined = salted.join(repeated, ["fac_f", "_salt"])
        out_columns = [c for c in joined.columns if c not in ("_salt", "_n")]
        if copies:
            return joined.select(*out_columns, F.col("_n").alias(copies))
        copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("_copy")
        return joined.select(*out_columns, copy).drop("_copy")

    def _expand(
        self, obs: DataFrame, measure_id: str, copies: str | None, resolution: DataFrame | None
    ) -> DataFrame:
        return self.resolve_rows(obs, resolution, copies).withColumn("measure_id", F.lit(measure_id))

    def fact_readmissions(self, copies: str | None = None, resolution: DataFrame | None = None) -> DataFrame:
        """fact_readmissions rows (before the calendar check); with ``copies``, repeated rows once with a count.

        Dimension keys that ``resolution`` carries follow the other columns.
        """
        rows = self._expand(self.readmission_obs(), MEASURES[0][0], copies, resolution)
        return rows.select(
            "facility_id", "measure_id", F.col("date_key").cast("int").alias("date_key"),
            *LOCATION_COLUMNS, *OWNERSHIP_COLUMNS, "decimal_score", "compared_to_national",
            *([copies] if copies else []), *[c for c in HOSPITAL_KEYS if c in rows.columns],
        )

    def fact_wait_times(self, copies: str | None = None, resolution: DataFrame | None = None) -> DataFrame:
        """fact_er_wait_times rows, with the same options as ``fact_readmissions``."""
        rows = self._expand(self.wait_obs(), MEASURES[1][0], copies, resolution)
        return rows.select(
            "facility_id", "measure_id", F.col("date_key").cast("int").alias("date_key"),
            *LOCATION_COLUMNS, *OWNERSHIP_COLUMNS, "integer_score",
            *([copies] if copies else []), *[c for c in HOSPITAL_KEYS if c in rows.columns],
        )

    # Checks ---------------------------------------------------------------------

    def hospital_checks(self) -> DataFrame:
        """(check_name, violations) for the hospital key, required columns and widths, in one pass."""
        widths = ods.HOSPITAL_WIDTHS
        too_wide = F.lit(False)
        for c, w in widths.items():
            too_wide = too_wide | F.coalesce(text_length(c) > w, F.lit(False))
        per_key = self.hospitals.groupBy(fold("facility_id").alias("_key")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("facility_name").isNull()).alias("no_name"),
            F.count_if(F.col("state").isNull()).alias("no_state"),
            F.count_if(too_wide).alias("too_wide"),
        )
        totals = per_key.agg(
            F.sum(F.when(F.col("_key").isNull() | (F.col("rows") > 1), F.col("rows")).otherwise(0)).alias("k"),
            F.sum("no_name").alias("n"),
            F.sum("no_state").alias("s"),
            F.sum("too_wide").alias("w"),
        )
        names = [("hospital_key", "k"), ("hospital_name_present", "n"), ("hospital_state_present", "s"),
                 ("hospital_widths", "w")]
        return totals.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("check_name"),
                            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"),
                        )
                        for name, c in names
                    ]
                )
            )
        )

    def missing_id_checks(self, readmissions: bool, waits: bool) -> list[DataFrame]:
        """(check_name, violations): feed rows without a facility or measure id.

        They are counted before the measure filter and the join to known hospitals, which would drop
        them unseen. A star over already typed tables has no such rows to count.
        """
        if self.feeds is None:
            return []
        wanted = [("unplanned_visits", self.feeds.unplanned_visits)] * readmissions
        wanted += [("timely_care", self.feeds.timely_care)] * waits
        return [
            feed.agg(F.count_if(F.col("facility_id").isNull() | F.col("measure_id").isNull()).alias("violations")).select(
                F.lit(f"{name}_ids_present").alias("check_name"), F.col("violations").cast("bigint").alias("violations")
            )
            for name, feed in wanted
        ]

    def calendar_orphans(self, obs: DataFrame, measure_id: str) -> DataFrame:
        """Fact rows, grouped by (measure_id, facility_id, date_key), whose date key is not in the calendar."""
        start, end = self.calendar
        outside = obs.where(~in_calendar("date_key", start, end)).groupBy("fac_f", "date_key").agg(
            F.count(F.lit(1)).alias("obs_rows")
        )
        return outside.join(self.hospital_profile, "fac_f").select(
            F.lit(measure_id).alias("measure_id"),
            "facility_id",
            F.col("date_key").cast("int").alias("date_key"),
            (F.col("obs_rows") * F.col("fan_out")).cast("bigint").alias("fact_rows"),
        )

    def fact_date_orphans(self, readmissions: bool = True, waits: bool = True) -> DataFrame:
        parts = []
        if readmissions:
            parts.append(self.calendar_orphans(self.readmission_obs(), MEASURES[0][0]))
        if waits:
            parts.append(self.calendar_orphans(self.wait_obs(), MEASURES[1][0]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def calendar_check(self, readmissions: bool = True, waits: bool = True) -> DataFrame:
        orphans = self.fact_date_orphans(readmissions, waits)
        return orphans.agg(F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit("fact_date_in_calendar").alias("check_name"), "violations"
        )

    def reaching_hospitals(self) -> DataFrame:
        """Folded ids of hospitals whose observations reach the fact.

        The location and ownership dimensions are built from these same
        hospitals, so a hospital always finds its own rows there: it reaches
        the fact exactly when its city, type and ownership are present. This
        avoids computing the fan-out when only the presence of a row matters.
        """
        present = F.col("city").isNotNull() & F.col("hospital_type").isNotNull() & F.col(
            "ownership_type"
        ).isNotNull()
        return self.hospitals.where(present).select(fold("facility_id").alias("fac_f"))

    def calendar_violations(self, readmissions: bool = True, waits: bool = True) -> DataFrame:
        """(check_name, violations): observations reaching the fact with a date key outside the calendar.

        Counts observations, not fan-out rows; any count above zero fails the load.
        """
        start, end = self.calendar
        frames = []
        if readmissions:
            frames.append(self.readmission_obs().select("fac_f", "date_key"))
        if waits:
            frames.append(self.wait_obs().select("fac_f", "date_key"))
        obs = frames[0]
        for f in frames[1:]:
            obs = obs.unionByName(f)
        outside = obs.where(~in_calendar("date_key", start, end)).join(self.reaching_hospitals(), "fac_f", "left_semi")
        return outside.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit("fact_date_in_calendar").alias("check_name"), "violations"
        )

    def validate(
        self,
        readmissions: bool = True,
        waits: bool = True,
        extra_checks: list[DataFrame] | None = None,
        hospitals: bool = True,
    ) -> "QualityStar":
        """Fail unless the hospitals pass their checks and every fact date key is in the calendar.

        Runs as one Spark job over a bounded report (one row per check).
        """
        reports = [self.hospital_checks()] if hospitals else []
        if readmissions or waits:
            reports.append(self.calendar_violations(readmissions, waits))
        reports.extend(extra_checks or [])
        if not reports:
            return self
        report = reports[0]
        for extra in reports[1:]:
            report = report.unionByName(extra)
        enforce(report, "warehouse load")
        return self


__all__ = ["QualityStar", "IntegrityError", "LOCATION_MATCHES"]
