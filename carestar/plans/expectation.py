"""What a hospital's rating, type, ownership and state together let expect of its readmission score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions import fold
from carestar.plans.analyses import readmission_partials
from carestar.plans.star import QualityStar

EFFECTS = ["overall_rating", "hospital_type", "ownership_type", "state"]


def expected_readmission(star: QualityStar) -> DataFrame:
    """Observed mean readmission score of every hospital next to its fitted value.

    The fit is by least squares over all hospitals alike, with one effect for each rating, type,
    ownership and state; unrated hospitals share a rating of their own. Spark counts how often two
    categories meet, and only those counts reach the driver, so the system solved there grows with
    the number of categories and not with that of hospitals. Effects that categories share
    can't be told apart, but the fitted values are the same for every solution.
    """
    states = star.hospital_locations.groupBy("fac_f").agg(F.min("state").alias("state"))
    scored = readmission_partials(star).join(star.hospital_profile, "fac_f").join(states, "fac_f").select(
        "facility_id", "facility_name", "overall_rating",
        ((F.col("total") * 100).cast("double") / F.col("n") / 100).alias("observed_score"),
        F.array(*[F.concat(F.lit(f"{c}="), F.coalesce(fold(F.col(c).cast("string")), F.lit(""))) for c in EFFECTS]).alias("of"),
    )
    one = scored.select("observed_score", "of", F.explode("of").alias("x"))
    met = one.select("x", F.explode("of").alias("y")).groupBy("x", "y").count().collect()
    sums = {r["x"]: r["total"] for r in one.groupBy("x").agg(F.sum("observed_score").alias("total")).collect()}
    place = {x: i for i, x in enumerate(sorted(sums))}
    counts = np.zeros((len(place), len(place)))
    for x, y, n in met:
        counts[place[x], place[y]] = n
    fitted = np.linalg.lstsq(counts, np.array([sums[x] for x in place]), rcond=None)[0] if place else []
    effects = star.hospitals.sparkSession.createDataFrame(
        [(x, float(e)) for x, e in zip(place, fitted)], "x string, effect double")
    expected = scored.select("facility_id", F.explode("of").alias("x")).join(effects, "x").groupBy("facility_id").agg(
        F.sum("effect").alias("expected_score"))
    return scored.join(expected, "facility_id").select(
        "facility_id", "facility_name", "overall_rating", "observed_score", "expected_score")
