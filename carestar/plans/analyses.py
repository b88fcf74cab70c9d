"""Questions answered from the quality star.

Every mean is over fact rows (an observation counts once per fact row it
produced) and is rounded once, half away from zero. Observations are reduced
per facility first, so no shuffle carries raw rows of a hot facility and the
location fan-out is applied as a weight instead of multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import fold, mentions_worse, rounded_mean, rounded_ratio
from carestar.plans.dimensions import MEASURES, date_dimension
from carestar.plans.star import QualityStar

WORSE_COHORT = "Underperforming (Worse than National)"
OTHER_COHORT = "Standard / Better"
DEFAULT_MIN_RATING = 4


def _wide(c) -> F.Column:
    return F.col(c).cast("decimal(38,0)")


def readmission_partials(star: QualityStar, *keys) -> DataFrame:
    """Per facility (and optional keys): scored rows, exact score sum, min and max."""
    return (
        star.readmission_obs()
        .where(F.col("decimal_score").isNotNull())
        .groupBy("fac_f", *keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("decimal_score").cast("decimal(38,2)")).alias("total"),
            F.min("decimal_score").alias("low"),
            F.max("decimal_score").alias("high"),
        )
    )


def wait_partials(star: QualityStar) -> DataFrame:
    """Per facility: rows with minutes, their exact sum and the maximum."""
    return (
        star.wait_obs()
        .where(F.col("integer_score").isNotNull())
        .groupBy("fac_f")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("integer_score").cast("bigint")).alias("total"),
            F.max("integer_score").alias("high"),
        )
    )


def _weighted(df: DataFrame) -> DataFrame:
    return df.withColumn("w_n", F.col("n") * F.col("fan_out")).withColumn(
        "w_total", F.col("total") * F.col("fan_out")
    )


def readmission_summary(star: QualityStar, group_col: str, where=None) -> DataFrame:
    """Hospitals, weighted exact mean, min and max of readmission scores per hospital-level group."""
    profile = star.hospital_profile
    if where is not None:
        profile = profile.where(where)
    rows = _weighted(readmission_partials(star).join(profile, "fac_f"))
    return rows.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("total_hospitals"),  # one row per facility after the partials
        F.sum("w_total").alias("w_total"),
        F.sum("w_n").alias("w_n"),
        F.min("low").alias("min_readmission_score"),
        F.max("high").alias("max_readmission_score"),
    )


def readmission_by_rating(star: QualityStar) -> DataFrame:
    """Readmission scores per star rating: hospitals, mean, minimum and maximum; highest rating first."""
    s = readmission_summary(star, "overall_rating", F.col("overall_rating").isNotNull())
    return s.select(
        "overall_rating",
        "total_hospitals",
        rounded_mean("w_total", "w_n", 5).alias("avg_readmission_score"),
        "min_readmission_score",
        "max_readmission_score",
    ).orderBy(F.col("overall_rating").desc())


def readmission_by_rating_from_fact(fact: DataFrame, dim_hospital: DataFrame) -> DataFrame:
    """As readmission_by_rating, from a published fact and its hospital dimension, joined by key.

    Only the readmission part of the fact is read, and its rows are reduced per
    hospital before the join.
    """
    scored = fact.where((F.col("measure_id") == MEASURES[0][0]) & F.col("decimal_score").isNotNull())
    per_hospital = scored.groupBy("hospital_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("decimal_score").cast("decimal(38,2)")).alias("total"),
        F.min("decimal_score").alias("low"),
        F.max("decimal_score").alias("high"),
    )
    rated = dim_hospital.where(F.col("overall_rating").isNotNull()).select("hospital_key", "overall_rating")
    totals = per_hospital.join(rated, "hospital_key").groupBy("overall_rating").agg(
        F.count(F.lit(1)).alias("total_hospitals"), F.sum("total").alias("total"), F.sum("n").alias("n"),
        F.min("low").alias("min_readmission_score"), F.max("high").alias("max_readmission_score"),
    )
    return totals.select(
        "overall_rating", "total_hospitals", rounded_mean("total", "n", 5).alias("avg_readmission_score"),
        "min_readmission_score", "max_readmission_score",
    ).orderBy(F.col("overall_rating").desc())


def approx_hospitals_by_rating(star: QualityStar, rsd: float = 0.01) -> DataFrame:
    """As readmission_by_rating, with a HyperLogLog++ estimate of distinct hospitals for very large facts."""
    profile = star.hospital_profile.where(F.col("overall_rating").isNotNull())
    rows = _weighted(readmission_partials(star).join(profile, "fac_f"))
    return (
        rows.groupBy("overall_rating")
        .agg(
            F.approx_count_distinct("facility_id", rsd).cast("double").alias("approx_total_hospitals"),
            F.sum("w_total").alias("w_total"),
            F.sum("w_n").alias("w_n"),
            F.min("low").alias("min_readmission_score"),
            F.max("high").alias("max_readmission_score"),
        )
        .select(
            "overall_rating",
            "approx_total_hospitals",
            rounded_mean("w_total", "w_n", 5).alias("avg_readmission_score"),
            "min_readmission_score",
            "max_readmission_score",
        )
        .orderBy(F.col("overall_rating").desc())
    )


def readmission_by_ownership(star: QualityStar) -> DataFrame:
    """Readmission scores per ownership type (case and trailing spaces ignored); lowest mean first."""
    profile = star.hospital_profile.where(F.col("ownership_type").isNotNull())
    rows = _weighted(readmission_partials(star).join(profile, "fac_f"))
    s = rows.groupBy(fold("ownership_type").alias("_owner")).agg(
        F.min("ownership_type").alias("ownership_type"),
        F.count(F.lit(1)).alias("total_hospitals"),
        F.sum("w_total").alias("w_total"),
        F.sum("w_n").alias("w_n"),
        F.min("low").alias("min_readmission_score"),
        F.max("high").alias("max_readmission_score"),
    )
    return s.select(
        "ownership_type",
        "total_hospitals",
        rounded_mean("w_total", "w_n", 5).alias("avg_readmission_score"),
        "min_readmission_score",
        "max_readmission_score",
    ).orderBy(F.col("avg_readmission_score").asc())


def ownership_by_state(star: QualityStar) -> DataFrame:
    """Readmission mean per state and ownership type next to the state's own mean.

    An ownership type or state reads the same in every row: in its smallest spelling.
    """
    spelled = star.hospital_locations.groupBy("fac_f").agg(F.min("state").alias("state"))
    profile = star.hospital_profile.where(F.col("ownership_type").isNotNull()).join(spelled, "fac_f")
    rows = _weighted(readmission_partials(star).join(profile, "fac_f"))
    groups = rows.groupBy(fold("state").alias("_state"), fold("ownership_type").alias("_owner")).agg(
        F.min("state").alias("state"),
        F.min("ownership_type").alias("ownership_type"),
        F.count(F.lit(1)).alias("total_hospitals"),
        F.sum("w_total").alias("w_total"),
        F.sum("w_n").alias("w_n"),
    )
    in_state, of_owner = Window.partitionBy("_state"), Window.partitionBy("_owner")
    totals = groups.select(
        F.min("state").over(in_state).alias("state"),
        F.min("ownership_type").over(of_owner).alias("ownership_type"),
        "total_hospitals", "w_total", "w_n",
        F.sum("w_total").over(in_state).alias("state_total"),
        F.sum("w_n").over(in_state).alias("state_n"),
    )
    return totals.select(
        "state", "ownership_type", "total_hospitals",
        rounded_mean("w_total", "w_n", 5).alias("avg_readmission_score"),
        rounded_mean("state_total", "state_n", 5).alias("state_avg_readmission_score"),
    )


def er_wait_by_hospital_type(star: QualityStar) -> DataFrame:
    """Emergency-department minutes per hospital type: hospitals, mean and worst; longest mean first."""
    rows = _weighted(wait_partials(star).join(star.hospital_profile, "fac_f"))
    s = rows.groupBy(fold("hospital_type").alias("_type")).agg(
        F.min("hospital_type").alias("hospital_type"),
        F.count(F.lit(1)).alias("total_hospitals"),
        F.sum("w_total").alias("w_total"),
        F.sum("w_n").alias("w_n"),
        F.max("high").alias("worst_er_wait_time"),
    )
    return s.select(
        "hospital_type",
        "total_hospitals",
        rounded_mean("w_total", "w_n", 6).alias("avg_er_wait_time_minutes"),
        "worst_er_wait_time",
    ).orderBy(F.col("avg_er_wait_time_minutes").desc())


def cohort_sides(star: QualityStar) -> DataFrame:
    """Per facility on both sides of the cohort comparison, in fact rows.

    Readmission side: rows with a comparison, split into the worse and the
    other cohort. Wait side: rows with minutes, and their minute total.
    """
    readm = (
        star.readmission_obs()
        .where(F.col("compared_to_national").isNotNull())
        .groupBy("fac_f")
        .agg(
            F.count_if(mentions_worse("compared_to_national")).alias("worse"),
            F.count_if(~mentions_worse("compared_to_national")).alias("other"),
        )
    )
    waits = wait_partials(star).select("fac_f", F.col("n").alias("waits"), F.col("total").alias("minutes"))
    profile = star.hospital_profile.select("fac_f", "facility_id", "fan_out")
    k = F.col("fan_out")
    return readm.join(waits, "fac_f").join(profile, "fac_f").select(
        "fac_f",
        "facility_id",
        (F.col("worse") * k).alias("worse_rows"),
        (F.col("other") * k).alias("other_rows"),
        (F.col("waits") * k).alias("wait_rows"),
        (_wide("minutes") * k).alias("wait_minutes"),
    )


def cohort_pair_weights(star: QualityStar) -> DataFrame:
    """Per hospital: readmission rows by cohort, wait rows and the row pairs it adds to the cohort comparison."""
    sides = cohort_sides(star)
    return sides.select(
        "facility_id",
        F.col("worse_rows").cast("bigint").alias("worse_rows"),
        F.col("other_rows").cast("bigint").alias("other_rows"),
        F.col("wait_rows").cast("bigint").alias("wait_rows"),
        ((F.col("worse_rows") + F.col("other_rows")) * F.col("wait_rows")).cast("bigint").alias("pairs"),
    )


def er_wait_by_cohort(star: QualityStar) -> DataFrame:
    """Mean emergency minutes over all (readmission row, wait row) pairs of a hospital, per readmission cohort.

    A hospital with a readmission rows and b wait rows gives a*b pairs; the
    pairs are counted from per-hospital totals instead of being joined.
    """
    sides = cohort_sides(star)
    per_cohort = sides.select(
        F.inline(
            F.array(
                F.struct(F.lit(WORSE_COHORT).alias("readmission_cohort"), _wide("worse_rows").alias("a"),
                         "wait_rows", "wait_minutes"),
                F.struct(F.lit(OTHER_COHORT).alias("readmission_cohort"), _wide("other_rows").alias("a"),
                         "wait_rows", "wait_minutes"),
            )
        )
    ).where(F.col("a") > 0)
    s = per_cohort.groupBy("readmission_cohort").agg(
        F.count(F.lit(1)).alias("sample_size"),
        F.sum(F.col("a") * F.col("wait_minutes")).alias("pair_minutes"),
        F.sum(F.col("a") * _wide("wait_rows")).alias("pairs"),
    )
    return s.select(
        "readmission_cohort",
        "sample_size",
        rounded_mean("pair_minutes", "pairs", 6).alias("avg_er_wait_time_minutes"),
    ).orderBy(F.col("avg_er_wait_time_minutes").desc())


def high_rating_outliers(star: QualityStar, min_rating: int = DEFAULT_MIN_RATING) -> DataFrame:
    """Readmission fact rows of hospitals rated min_rating or more whose comparison is worse than national.

    One row per fact row: location fan-out repeats and NULL scores stay.
    """
    obs = star.readmission_obs().where(mentions_worse("compared_to_national"))
    resolution = star.hospital_resolution.where(F.col("overall_rating") >= min_rating)
    rows = star.resolve_rows(obs, resolution)
    return rows.select(
        "facility_id",
        "facility_name",
        "state",
        "overall_rating",
        F.col("decimal_score").alias("readmission_score"),
        "compared_to_national",
    ).orderBy(F.col("overall_rating").desc(), F.col("readmission_score").desc_nulls_last())


def outlier_partials(star: QualityStar, min_rating: int = DEFAULT_MIN_RATING) -> DataFrame:
    obs = star.readmission_obs().where(mentions_worse("compared_to_national"))
    per_fac = obs.groupBy("fac_f").agg(F.count(F.lit(1)).alias("n"))
    profile = star.hospital_profile.where(F.col("overall_rating") >= min_rating)
    return per_fac.join(profile, "fac_f")


def outlier_count(star: QualityStar, min_rating: int = DEFAULT_MIN_RATING) -> DataFrame:
    """Number of high-rating outlier fact rows and of distinct hospitals among them (one row)."""
    rows = outlier_partials(star, min_rating)
    return rows.agg(
        F.coalesce(F.sum(F.col("n") * F.col("fan_out")), F.lit(0)).cast("bigint").alias("outlier_rows"),
        F.count(F.lit(1)).cast("bigint").alias("outlier_hospitals"),
    )


def rating_gap(by_rating: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Relative gap, in percent, between the low-star and high-star mean readmission scores (one row)."""
    pair = by_rating.agg(
        F.max(F.when(F.col("overall_rating") == low, F.col("avg_readmission_score"))).alias("low_star_avg"),
        F.max(F.when(F.col("overall_rating") == high, F.col("avg_readmission_score"))).alias("high_star_avg"),
    )
    return pair.select(
        "low_star_avg",
        "high_star_avg",
        rounded_ratio("(low_star_avg - high_star_avg) * 10000", "high_star_avg * 100", 6).alias("gap_pct"),
    )


def readmission_by_quarter(star: QualityStar) -> DataFrame:
    """Readmission fact rows, hospitals and mean score per calendar quarter of the period end."""
    calendar = date_dimension(star.hospitals.sparkSession, *star.calendar).select("date_key", "year", "quarter")
    parts = readmission_partials(star, "date_key").join(star.hospital_profile.select("fac_f", "fan_out"), "fac_f")
    # the calendar has one row per day of a fixed span: a known size bound
    rows = _weighted(parts.join(F.broadcast(calendar), "date_key"))
    # per facility and quarter first, so hospitals are counted without a distinct aggregate
    per_facility = rows.groupBy("year", "quarter", "fac_f").agg(
        F.sum("w_total").alias("w_total"), F.sum("w_n").alias("w_n")
    )
    s = per_facility.groupBy("year", "quarter").agg(
        F.sum("w_n").cast("bigint").alias("fact_rows"),
        F.count(F.lit(1)).alias("total_hospitals"),
        F.sum("w_total").alias("w_total"),
        F.sum("w_n").alias("w_n"),
    )
    return s.select(
        "year",
        "quarter",
        "fact_rows",
        "total_hospitals",
        rounded_mean("w_total", "w_n", 5).alias("avg_readmission_score"),
    ).orderBy("year", "quarter")


def hospital_scorecard(star: QualityStar) -> DataFrame:
    """Per hospital in the fact: rating, fact rows and mean of each measure, and whether any comparison is worse."""
    readm = star.readmission_obs().groupBy("fac_f").agg(
        F.count(F.lit(1)).alias("r_rows"),
        F.count("decimal_score").alias("r_n"),
        F.sum(F.col("decimal_score").cast("decimal(38,2)")).alias("r_total"),
        F.max(F.coalesce(mentions_worse("compared_to_national"), F.lit(False))).alias("any_worse"),
    )
    waits = star.wait_obs().groupBy("fac_f").agg(
        F.count(F.lit(1)).alias("w_rows"),
        F.count("integer_score").alias("w_n"),
        F.sum(F.col("integer_score").cast("bigint")).alias("w_total"),
    )
    both = readm.join(waits, "fac_f", "full_outer").join(star.hospital_profile, "fac_f")
    k = F.col("fan_out")
    return both.select(
        "facility_id",
        "facility_name",
        "overall_rating",
        (F.coalesce(F.col("r_rows"), F.lit(0)) * k).cast("bigint").alias("readmission_rows"),
        # the fan-out weights every row of a hospital alike, so it cancels in its own means
        rounded_mean("r_total", "r_n", 5).alias("avg_readmission_score"),
        (F.coalesce(F.col("w_rows"), F.lit(0)) * k).cast("bigint").alias("wait_rows"),
        rounded_mean("w_total", "w_n", 6).alias("avg_er_wait_time_minutes"),
        F.coalesce(F.col("any_worse"), F.lit(False)).alias("any_worse"),
    )


def approx_wait_quantiles(star: QualityStar, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of emergency minutes per hospital type, one value per fact row.

    Uses Spark's mergeable quantile sketch (rank error about rows/accuracy);
    each observation is repeated fan_out times, which is bounded by the number
    of location rows of one city.
    """
    values = (
        star.wait_obs()
        .where(F.col("integer_score").isNotNull())
        .join(star.hospital_profile, "fac_f")
        .select("hospital_type", "integer_score", F.explode(F.sequence(F.lit(1), F.col("fan_out"))).alias("_copy"))
    )
    s = values.groupBy(fold("hospital_type").alias("_type")).agg(
        F.min("hospital_type").alias("hospital_type"),
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("integer_score", 0.5, accuracy).alias("approx_median"),
        F.percentile_approx("integer_score", 0.9, accuracy).alias("approx_p90"),
    )
    return s.select(
        "hospital_type",
        "rows",
        F.col("approx_median").cast("int").alias("approx_median"),
        F.col("approx_p90").cast("int").alias("approx_p90"),
    )


# Headline findings: (finding, hospital_type or ownership matched ignoring case and trailing spaces).
WAIT_FINDINGS = [
    ("er_wait_acute_care", "Acute Care Hospitals"),
    ("er_wait_critical_access", "Critical Access Hospitals"),
]
OWNERSHIP_FINDINGS = [
    ("readmission_physician", "Physician"),
    ("readmission_government_state", "Government - State"),
]


def quality_findings(star: QualityStar) -> DataFrame:
    """The headline findings in one table: nine (finding, value) rows, value NULL when its source row is missing.

    Each source analysis appears once in the plan and yields its findings as rows.
    """
    value_type = "decimal(12,2)"

    def rows(df: DataFrame, findings: list[tuple[str, F.Column]]) -> DataFrame:
        return df.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(name).alias("finding"), value.cast(value_type).alias("value"))
                      for name, value in findings]
                )
            )
        )

    def picked(df: DataFrame, key: str, value: str, findings: list[tuple[str, str]]) -> DataFrame:
        one_row = df.agg(
            *[F.max(F.when(fold(key) == match.lower(), F.col(value))).alias(name) for name, match in findings]
        )
        return rows(one_row, [(name, F.col(name)) for name, _ in findings])

    frames = [
        rows(
            rating_gap(readmission_by_rating(star)),
            [
                ("low_star_avg_readmission", F.col("low_star_avg")),
                ("high_star_avg_readmission", F.col("high_star_avg")),
                ("rating_gap_pct", F.col("gap_pct")),
            ],
        ),
        rows(
            outlier_count(star),
            [
                ("high_rated_worse_rows", F.col("outlier_rows")),
                ("high_rated_worse_hospitals", F.col("outlier_hospitals")),
            ],
        ),
        picked(er_wait_by_hospital_type(star), "hospital_type", "avg_er_wait_time_minutes", WAIT_FINDINGS),
        picked(readmission_by_ownership(star), "ownership_type", "avg_readmission_score", OWNERSHIP_FINDINGS),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def readmission_by_state(star: QualityStar) -> DataFrame:
    """Readmission scores per state of the fact rows' locations (case and trailing spaces ignored); highest mean first.

    A state shows the smallest spelling among its fact rows' location rows.
    """
    spelled = star.hospital_locations.groupBy("fac_f").agg(F.min("state").alias("location_state"))
    profile = star.hospital_profile.join(spelled, "fac_f")
    rows = _weighted(readmission_partials(star).join(profile, "fac_f"))
    s = rows.groupBy(fold("location_state").alias("_state")).agg(
        F.min("location_state").alias("state"),
        F.count(F.lit(1)).alias("total_hospitals"),
        F.sum("w_n").cast("bigint").alias("fact_rows"),
        F.sum("w_total").alias("w_total"),
        F.sum("w_n").alias("w_n"),
        F.min("low").alias("min_readmission_score"),
        F.max("high").alias("max_readmission_score"),
    )
    return s.select(
        "state",
        "total_hospitals",
        "fact_rows",
        rounded_mean("w_total", "w_n", 5).alias("avg_readmission_score"),
        "min_readmission_score",
        "max_readmission_score",
    ).orderBy(F.col("avg_readmission_score").desc())


def er_wait_by_quarter(star: QualityStar) -> DataFrame:
    """Emergency-department minutes per calendar quarter of the period end: fact rows, hospitals, mean, worst."""
    calendar = date_dimension(star.hospitals.sparkSession, *star.calendar).select("date_key", "year", "quarter")
    parts = (
        star.wait_obs()
        .where(F.col("integer_score").isNotNull())
        .groupBy("fac_f", "date_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("integer_score").cast("bigint")).alias("total"),
            F.max("integer_score").alias("high"),
        )
        .join(star.hospital_profile.select("fac_f", "fan_out"), "fac_f")
    )
    # the calendar has one row per day of a fixed span: a known size bound
    rows = _weighted(parts.join(F.broadcast(calendar), "date_key"))
    # per facility and quarter first, so hospitals are counted without a distinct aggregate
    per_facility = rows.groupBy("year", "quarter", "fac_f").agg(
        F.sum("w_total").alias("w_total"), F.sum("w_n").alias("w_n"), F.max("high").alias("high")
    )
    s = per_facility.groupBy("year", "quarter").agg(
        F.sum("w_n").cast("bigint").alias("fact_rows"),
        F.count(F.lit(1)).alias("total_hospitals"),
        F.sum("w_total").alias("w_total"),
        F.sum("w_n").alias("w_n"),
        F.max("high").alias("worst_er_wait_time"),
    )
    return s.select(
        "year",
        "quarter",
        "fact_rows",
        "total_hospitals",
        rounded_mean("w_total", "w_n", 6).alias("avg_er_wait_time_minutes"),
        "worst_er_wait_time",
    ).orderBy("year", "quarter")
