"""What all deliveries together say: past versions of hospitals, current scores and keys that last.

Each table is kept up to date by ``refreshed``: a run stages only the files that no earlier one took
in, and publishes the table together with the list of deliveries behind it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions import fold, parse_date, parse_decimal
from carestar.operators.keys import number_rows
from carestar.operators.tables import TransientFolder, write_table
from carestar.plans import ods
from carestar.plans.dimensions import LOCATION_COLUMNS, OWNERSHIP_COLUMNS
from carestar.plans.refresh import FeedHistory, delivery_order, file_quarter
from carestar.session import checkpoint_dir

OBSERVATION_FEEDS = ["unplanned_visits", "timely_care"]

# Columns whose distinct contents each dimension numbers; the first of them is never NULL there.
DIMENSIONS = {"hospital": ["facility_id"], "location": LOCATION_COLUMNS, "ownership": OWNERSHIP_COLUMNS}
DIMENSION_COLUMNS = [c for columns in DIMENSIONS.values() for c in columns]
KEYS_SCHEMA = "dimension string, dimension_key bigint, " + "".join(
    f"{c} string, " for c in DIMENSION_COLUMNS) + "first_file_name string"


def refreshed(
    spark: SparkSession,
    feed_files: DataFrame,
    root: str,
    table: str,
    build: Callable[[FeedHistory, DataFrame], DataFrame],
) -> DataFrame:
    """The table that ``build`` makes of all deliveries taken in, rebuilt only when new ones arrived."""
    history = FeedHistory(spark, root)
    if history.releases.latest() is None or history.has_new(feed_files):
        with history.releases.new() as release:
            taken = history.take_in(feed_files, release)
            write_table(build(history, taken), f"{release.path}/{table}")
    return spark.read.parquet(f"{history.releases.latest()}/{table}")


def hospital_versions(history: FeedHistory, taken: DataFrame) -> DataFrame:
    """One row per version of a hospital, valid from its first quarter to the day before the next version.

    The newest row of each listed quarter counts. A version ends when any column differs from the
    quarter listed before; text is compared ignoring case and trailing spaces.
    """
    rows = history.dated("hospital_general", taken).where("facility_id is not null")
    typed = ods.clean_hospitals(rows.withColumn("_order", delivery_order()), "_order", file_quarter().alias("_quarter"))
    newest = typed.groupBy(fold("facility_id").alias("_facility"), "_quarter").agg(
        F.max_by(F.struct(*ods.HOSPITAL_COLUMNS), "_order").alias("row"))
    # a hospital has one row per quarter, so its history fits into one task
    timeline = Window.partitionBy("_facility").orderBy("_quarter")
    compared = F.struct(*[fold(f"row.{c}") for c in ods.HOSPITAL_COLUMNS[1:-1]], "row.overall_rating")
    first_day = F.make_date(
        F.substr("_quarter", F.lit(1), F.lit(4)).try_cast("int"),
        F.substr("_quarter", F.lit(6), F.lit(1)).try_cast("int") * 3 - 2, F.lit(1))
    listed = newest.withColumns({"_now": compared, "valid_from": first_day})
    changed = ~F.col("_now").eqNullSafe(F.lag("_now").over(timeline))
    versions = listed.withColumn("_changed", changed).where("_changed")
    return versions.select(
        "row.facility_id", "valid_from", F.date_sub(F.lead("valid_from").over(timeline), 1).alias("valid_to"),
        *[f"row.{c}" for c in ods.HOSPITAL_COLUMNS[1:]])


def current_scores(history: FeedHistory, taken: DataFrame) -> DataFrame:
    """One row per hospital, measure and period end: the score first reported, the current one, and any change.

    All rows of a figure meet in one aggregation, which is combined before rows are shuffled.
    """
    parts = []
    for feed in OBSERVATION_FEEDS:
        rows = history.dated(feed, taken)
        parts.append(rows.select(
            F.lit(feed).alias("feed"), "facility_id", "measure_id", parse_date("end_date").alias("end_date"),
            parse_decimal("score").alias("score"), delivery_order().alias("order")))
    rows = parts[0].unionByName(parts[1]).where("facility_id is not null and measure_id is not null and end_date is not null")
    differs = (F.min("score") < F.max("score")) | ((F.count("score") > 0) & (F.count("score") < F.count(F.lit(1))))
    figures = rows.groupBy(
        "feed", fold("facility_id").alias("_facility"), fold("measure_id").alias("_measure"), "end_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min_by(F.struct("score"), "order").alias("first"),
        F.max_by(F.struct("facility_id", "measure_id", "score"), "order").alias("newest"),
        F.coalesce(differs, F.lit(False)).alias("restated"),
    )
    return figures.select(
        "feed", "newest.facility_id", "newest.measure_id", "end_date", "reports",
        F.col("first.score").alias("first_score"), F.col("newest.score").alias("current_score"), "restated")


def lasting_keys(history: FeedHistory, taken: DataFrame) -> DataFrame:
    """Keys of every hospital, location and ownership ever delivered, numbered in order of first arrival.

    Keys given by earlier runs are read back; only contents not seen before are numbered, after them.
    """
    spark, before = history.spark, history.releases.latest()
    known = spark.read.schema(KEYS_SCHEMA).parquet(f"{before}/dimension_keys") if before else spark.createDataFrame([], KEYS_SCHEMA)
    new_files = taken.where(F.col("staged_in") == taken.agg(F.max("staged_in")).first()[0])
    rows = ods.clean_hospitals(
        history.dated("hospital_general", new_files), "file_name", F.struct("first_delivered_at", "file_name", "line_no").alias("first"))
    each = []
    for dimension, columns in DIMENSIONS.items():
        texts = [(F.col(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in DIMENSION_COLUMNS]
        each.append(F.when(F.col(columns[0]).isNotNull(), F.struct(F.lit(dimension).alias("dimension"), *texts, "file_name", "first")))
    contents = rows.select(F.explode(F.array_compact(F.array(*each))).alias("c")).select("c.*")
    folded = [fold(c).alias(f"{c}_f") for c in DIMENSION_COLUMNS]
    firsts = contents.groupBy("dimension", *folded).agg(
        F.min_by(F.struct(*DIMENSION_COLUMNS, "file_name"), "first").alias("row"), F.min("first").alias("first"))
    seen = known.select(F.col("dimension").alias("of"), *[fold(c).alias(f"{c}_k") for c in DIMENSION_COLUMNS])
    same = [F.col("dimension") == F.col("of"), *[F.col(f"{c}_f").eqNullSafe(F.col(f"{c}_k")) for c in DIMENSION_COLUMNS]]
    new = firsts.join(seen, same, "left_anti").select("dimension", "first", "row.*")
    with TransientFolder(spark, checkpoint_dir(spark)) as staging:
        numbered = number_rows(new, "number", staging.path("keys"), ["dimension", "first"])
        # one number per dimension: where its new contents start, and the last key given before
        starts = {r[0]: r[1] for r in numbered.groupBy("dimension").agg(F.min("number")).collect()}
        last = {r[0]: r[1] for r in known.groupBy("dimension").agg(F.max("dimension_key")).collect()}
        shift = F.lit(0)
        for dimension, start in starts.items():
            shift = F.when(F.col("dimension") == dimension, last.get(dimension, 0) + 1 - start).otherwise(shift)
        keyed = numbered.select(
            "dimension", (F.col("number") + shift).cast("bigint").alias("dimension_key"), *DIMENSION_COLUMNS,
            F.col("file_name").alias("first_file_name"))
        return known.unionByName(keyed).checkpoint()
