"""One additive summary of the published star, from which dashboards compute any mean by any attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions import fold, mentions_worse
from carestar.plans.warehouse import Warehouse

SPELLED = ["state", "hospital_type", "ownership_type"]
GROUP = ["measure_id", "year", "quarter", *SPELLED, "overall_rating"]


def dashboard_summary(spark: SparkSession, star: Warehouse) -> DataFrame:
    """Fact rows, hospitals, worse comparisons and additive score totals per combination of attributes.

    Reads the published fact and its dimensions. Rows are added up per combination of keys before any
    dimension is joined, and per hospital before hospitals are counted. Text is compared ignoring
    case and trailing spaces and shown in its smallest spelling in the fact.
    """
    score = F.coalesce(F.col("decimal_score"), F.col("integer_score").cast("decimal(12,2)")).cast("decimal(12,2)")
    fact = star.read(spark, "fact_measures").withColumn("score", score)
    rows = fact.groupBy("measure_key", "date_key", "location_key", "ownership_key", "hospital_key").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(mentions_worse("compared_to_national")).alias("worse_rows"),
        F.count("score").alias("scored_rows"),
        F.sum("score").cast("decimal(28,2)").alias("score_sum"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    for dimension, key, columns in [
        ("dim_measure", "measure_key", ["measure_id"]),
        ("dim_date", "date_key", ["year", "quarter"]),
        ("dim_location", "location_key", ["state"]),
        ("dim_ownership", "ownership_key", ["hospital_type", "ownership_type"]),
        ("dim_hospital", "hospital_key", ["overall_rating"]),
    ]:
        rows = rows.join(star.read(spark, dimension).select(key, *columns), key)
    totals = [F.sum(c).alias(c) for c in ("fact_rows", "worse_rows", "scored_rows", "score_sum")]
    extremes = [F.min("min_score").alias("min_score"), F.max("max_score").alias("max_score")]
    spelled = [F.min(c).alias(c) for c in SPELLED]
    keys = [F.col(c) if c not in SPELLED else fold(c).alias(f"{c}_folded") for c in GROUP]
    names = [c if c not in SPELLED else f"{c}_folded" for c in GROUP]
    # per hospital first, so that hospitals are counted without a distinct aggregate
    per_hospital = rows.groupBy(*keys, "hospital_key").agg(*totals, *extremes, *spelled)
    grouped = per_hospital.groupBy(*names).agg(F.count(F.lit(1)).alias("hospitals"), *totals, *extremes, *spelled)
    for c in SPELLED:
        grouped = grouped.withColumn(c, F.min(c).over(Window.partitionBy(f"{c}_folded")))
    return grouped.select(
        *GROUP, "fact_rows", "hospitals", "worse_rows", "scored_rows", F.col("score_sum").cast("decimal(28,2)").alias("score_sum"),
        "min_score", "max_score")
