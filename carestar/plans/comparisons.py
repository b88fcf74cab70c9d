"""Hospitals compared by rating, readmission score and emergency minutes, each hospital weighing the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions import mentions_worse, rounded_mean, rounded_ratio
from carestar.operators.ranks import with_average_rank
from carestar.plans.analyses import readmission_partials, wait_partials
from carestar.plans.star import QualityStar

# Which two values of a hospital are set against each other.
PAIRS = [("rating", "readmission"), ("rating", "wait"), ("readmission", "wait")]


def hospital_values(star: QualityStar) -> DataFrame:
    """Rating, mean readmission score and mean emergency minutes of every hospital in the fact.

    Means come from exact sums in one division, so equal means are equal numbers. The location
    fan-out weights all rows of a hospital alike and cancels.
    """
    readmissions = readmission_partials(star).select(
        "fac_f", ((F.col("total") * 100).cast("double") / F.col("n") / 100).alias("readmission"))
    waits = wait_partials(star).select("fac_f", (F.col("total").cast("double") / F.col("n")).alias("wait"))
    rated = star.hospital_profile.select("fac_f", F.col("overall_rating").cast("double").alias("rating"))
    return readmissions.join(waits, "fac_f", "full_outer").join(rated, "fac_f")


def _correlation(x: str, y: str) -> Column:
    """Product-moment correlation of two columns; NULL where either is the same in all rows."""
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    exact = F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), exact)))


def quality_correlations(star: QualityStar) -> DataFrame:
    """Whether rating, readmission score and emergency minutes move together across hospitals.

    One row per pair of values: ``hospitals`` that have both, their ``pearson`` correlation and their
    ``spearman`` rank correlation. Both are NULL with fewer than two hospitals or when one value never varies.
    """
    each = [
        F.struct(F.lit(f"{x}_vs_{y}").alias("pair"), F.col(x).alias("x"), F.col(y).alias("y")) for x, y in PAIRS
    ]
    rows = hospital_values(star).select(F.inline(F.array(*each))).where("x is not null and y is not null")
    ranked = with_average_rank(with_average_rank(rows, "pair", "x", "x_rank"), "pair", "y", "y_rank")
    found = ranked.groupBy("pair").agg(
        F.count(F.lit(1)).alias("hospitals"), _correlation("x", "y").alias("pearson"),
        _correlation("x_rank", "y_rank").alias("spearman"),
    )
    names = star.hospitals.sparkSession.createDataFrame([(f"{x}_vs_{y}",) for x, y in PAIRS], "pair string")
    return names.join(found, "pair", "left").select(
        "pair", F.coalesce("hospitals", F.lit(0)).cast("bigint").alias("hospitals"), "pearson", "spearman")


def readmission_vs_wait(star: QualityStar) -> DataFrame:
    """Per hospital with a readmission comparison and emergency minutes: share of worse comparisons and both means."""
    readmissions = star.readmission_obs().groupBy("fac_f").agg(
        F.count_if(mentions_worse("compared_to_national")).alias("worse"),
        F.count("compared_to_national").alias("compared"),
        F.count("decimal_score").alias("r_n"),
        F.sum(F.col("decimal_score").cast("decimal(38,2)")).alias("r_total"),
    )
    waits = wait_partials(star).select("fac_f", F.col("n").alias("w_n"), F.col("total").alias("w_total"))
    both = readmissions.where("compared > 0").join(waits, "fac_f").join(star.hospital_profile, "fac_f")
    return both.select(
        "facility_id",
        "facility_name",
        rounded_ratio("worse", "compared", 5, 4).alias("worse_share"),
        rounded_mean("r_total", "r_n", 5).alias("avg_readmission_score"),
        rounded_mean("w_total", "w_n", 6).alias("avg_er_wait_time_minutes"),
    )
