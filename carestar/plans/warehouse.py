"""Building and publishing the warehouse.

The build reads the three feeds, checks everything that can fail (hospital
key, required columns, widths, calendar references of the fact) before any
table is written, then writes the ODS tables, the five dimensions and the
fact. Outputs are replaced as a whole by a rerun; the intermediate sorted
copies used to assign dense keys live in a run-owned transient folder that
is removed after the load. ``publish`` writes all tables as one release, which
readers see from one moment to the next.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.operators.integrity import dangling_keys, enforce, text_length
from carestar.operators.keys import number_as_written, number_rows
from carestar.operators.releases import Releases
from carestar.operators.tables import TransientFolder, write_table
from carestar.plans import ods
from carestar.plans.dimensions import LOCATION_COLUMNS, OWNERSHIP_COLUMNS, date_dimension, measure_dimension
from carestar.plans.star import HOSPITAL_KEYS, QualityStar
from carestar.session import checkpoint_dir

FACT_COLUMNS = [
    "facility_id", "measure_id", "date_key", *LOCATION_COLUMNS, *OWNERSHIP_COLUMNS,
    "decimal_score", "integer_score", "compared_to_national",
]

# What the stored fact refers to its dimensions by; the calendar's key is ``date_key``.
DIMENSION_KEYS = [*HOSPITAL_KEYS, "measure_key"]
KEYED_DIMENSIONS = ["dim_hospital", "dim_location", "dim_ownership", "dim_measure"]

MAX_CONCURRENT_WRITES = 4

WAREHOUSE_TABLES = [
    "ods_hospitals",
    "ods_readmissions",
    "ods_er_wait_times",
    "dim_date",
    "dim_hospital",
    "dim_location",
    "dim_ownership",
    "dim_measure",
    "fact_hospital_quality",
]

# The star that dashboards join by key: its fact holds keys and measures only.
STAR_KEYS = ["date_key", *DIMENSION_KEYS]
STAR_FACT_COLUMNS = [*STAR_KEYS, "decimal_score", "integer_score", "compared_to_national"]
STAR_TABLES = ["dim_date", *KEYED_DIMENSIONS, "fact_measures"]
# Facts over both measures; their rows carry the keys of the dimensions.
KEYED_FACTS = {"fact_hospital_quality", "fact_measures"}

FACT_SCHEMA = T.StructType(
    [
        T.StructField("fact_key", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in ["facility_id", "measure_id"]],
        T.StructField("date_key", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in LOCATION_COLUMNS + OWNERSHIP_COLUMNS],
        T.StructField("decimal_score", T.DecimalType(8, 2)),
        T.StructField("integer_score", T.IntegerType()),
        T.StructField("compared_to_national", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in DIMENSION_KEYS],
    ]
)

# Tables stored partitioned, so readers of one measure prune the other's files.
PARTITION_COLUMNS = {"fact_hospital_quality": ["measure_id"]}


@dataclass
class Warehouse:
    """Paths of the published tables."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table == "fact_hospital_quality":
            # a fixed schema types the partition column and reads an empty fact too;
            # partition columns come last when read back, so restore the column order
            df = spark.read.schema(FACT_SCHEMA).parquet(self.path(table))
            return df.select(*FACT_SCHEMA.names)
        return spark.read.parquet(self.path(table))

    def quality_fact(self, spark: SparkSession) -> DataFrame:
        """The fact with its descriptive columns and measures, without the keys of its dimensions."""
        return self.read(spark, "fact_hospital_quality").drop(*DIMENSION_KEYS)


def register_views(spark: SparkSession, warehouse: Warehouse, tables: list[str] | None = None) -> list[str]:
    """Expose published tables as temporary views named after them, for ``spark.sql``."""
    names = tables or WAREHOUSE_TABLES
    for table in names:
        warehouse.read(spark, table).createOrReplaceTempView(table)
    return names


def drop_views(spark: SparkSession, names: list[str]) -> None:
    """Remove temporary views; the published tables stay untouched."""
    for name in names:
        spark.catalog.dropTempView(name)


def star_from_warehouse(spark: SparkSession, warehouse: Warehouse, location_match: str = "city_state") -> QualityStar:
    """Analyse a published warehouse from its typed ODS tables instead of re-parsing the feeds."""
    return QualityStar.from_ods(
        warehouse.read(spark, "ods_hospitals"),
        warehouse.read(spark, "ods_readmissions"),
        warehouse.read(spark, "ods_er_wait_times"),
        location_match,
    )


def fact_rows(star: QualityStar, dimensions: dict[str, DataFrame], copies: str | None = None) -> DataFrame:
    """The quality fact without its own key: readmission rows and wait rows in one bag.

    ``dimensions`` holds the numbered dimensions whose keys the rows carry. With
    ``copies``, repeated rows may appear once with a count in that column.
    """
    extra = [*DIMENSION_KEYS, *([copies] if copies else [])]
    resolution = star.keyed_resolution(*[dimensions[d] for d in KEYED_DIMENSIONS[:3]])
    # the measure catalog is a fixed table of two rows
    measures = F.broadcast(dimensions["dim_measure"].select("measure_key", "measure_id"))
    readm = star.fact_readmissions(copies, resolution).withColumn("integer_score", F.lit(None).cast("int"))
    waits = (
        star.fact_wait_times(copies, resolution)
        .withColumn("decimal_score", F.lit(None).cast("decimal(8,2)"))
        .withColumn("compared_to_national", F.lit(None).cast("string"))
    )
    both = readm.unionByName(waits).join(measures, "measure_id", "left")
    return both.select(*FACT_COLUMNS, *extra)


def comparison_width_check(observations: DataFrame) -> DataFrame:
    """(check_name, violations): kept readmission rows whose comparison is wider than the fact's column."""
    too_wide = F.count_if(text_length("compared_to_national") > ods.COMPARISON_WIDTH)
    return observations.agg(too_wide.cast("bigint").alias("violations")).select(
        F.lit("compared_to_national_width").alias("check_name"), "violations"
    )


def key_checks(df: DataFrame, key: str, table: str) -> DataFrame:
    """(check_name, violations): rows whose surrogate key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    bad = per_key.where(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(f"{table}.{key}_unique").alias("check_name"), "violations"
    )


# Tables built from the hospital feed, so the hospital checks apply to them.
HOSPITAL_BASED = {"ods_hospitals", "dim_hospital", "dim_location", "dim_ownership",
                  *KEYED_FACTS, "fact_readmissions", "fact_er_wait_times"}


def build_warehouse(
    star: QualityStar, out_dir: str, tables: list[str] | None = None, number=number_rows
) -> Warehouse:
    """Validate, then write the requested tables (default: all nine) under ``out_dir``.

    Every check runs before the first table is published; on a violation it
    raises ``IntegrityError`` and writes nothing. Dense keys are assigned by
    ``number`` through a run-owned transient folder that is removed afterwards.
    """
    spark = star.hospitals.sparkSession
    wanted = tables or WAREHOUSE_TABLES
    checks = star.missing_id_checks("ods_readmissions" in wanted, "ods_er_wait_times" in wanted)
    if KEYED_FACTS & set(wanted):
        checks.append(comparison_width_check(star.ods_readmissions()))
    star.validate(
        readmissions=bool({*KEYED_FACTS, "fact_readmissions"} & set(wanted)),
        waits=bool({*KEYED_FACTS, "fact_er_wait_times"} & set(wanted)),
        extra_checks=checks,
        hospitals=bool(HOSPITAL_BASED & set(wanted)),
    )
    warehouse = Warehouse(out_dir)
    with TransientFolder(spark, checkpoint_dir(spark)) as staging:
        built: dict[str, DataFrame] = {}
        builders = _lazy_tables(star, staging, built, number)
        first = [t for t in KEYED_DIMENSIONS if t in wanted or KEYED_FACTS & set(wanted)]
        rest = [t for t in wanted if t not in first]
        with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_WRITES) as pool:
            # build every table first (keyed tables are sorted into the transient folder),
            # beginning with the dimensions whose keys the fact carries ...
            for names in (first, rest):
                built.update(zip(names, list(pool.map(lambda t: builders[t](), names))))
            # ... check the hospital key on the keyed dimension before anything is published ...
            if "dim_hospital" in built:
                enforce(key_checks(built["dim_hospital"], "hospital_key", "dim_hospital"), "warehouse load")
            # ... then publish; the tables are independent, so their jobs run side by side
            done = [pool.submit(write_table, built[t], warehouse.path(t), PARTITION_COLUMNS.get(t)) for t in wanted]
            for d in done:
                d.result()
    return warehouse


def publish(star: QualityStar, root: str, tables: list[str] | None = None, number=number_rows) -> Warehouse:
    """``build_warehouse`` as one new release under ``root``: readers see all of its tables or none."""
    with Releases(star.hospitals.sparkSession, root).new() as release:
        return build_warehouse(star, release.path, tables, number)


def published(spark: SparkSession, root: str) -> Warehouse | None:
    """The newest release under ``root``, or None before the first."""
    latest = Releases(spark, root).latest()
    return Warehouse(latest) if latest else None


def publish_star(star: QualityStar, root: str) -> Warehouse:
    """Publish the dimensions and a fact that refers to them by key alone.

    The stored fact is checked against the stored dimensions; a key that leads nowhere raises
    ``IntegrityError`` and nothing is published.
    """
    spark = star.hospitals.sparkSession
    with Releases(spark, root).new() as release:
        built = build_warehouse(star, release.path, STAR_TABLES, number_as_written)
        check_star_keys(spark, built)
    return built


def check_star_keys(spark: SparkSession, warehouse: Warehouse) -> None:
    """Fail unless every key of the stored fact stands in its stored dimension."""
    fact = warehouse.read(spark, "fact_measures")
    checks = [dangling_keys(fact, k, warehouse.read(spark, d)) for k, d in zip(STAR_KEYS, STAR_TABLES)]
    enforce(reduce(DataFrame.unionByName, checks), "star schema")


def star_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The stored fact with the attributes that its keys lead to."""
    rows = warehouse.read(spark, "fact_measures")
    for key, dimension, attributes in [
        ("hospital_key", "dim_hospital", ["facility_id"]),
        ("location_key", "dim_location", LOCATION_COLUMNS),
        ("ownership_key", "dim_ownership", OWNERSHIP_COLUMNS),
        ("measure_key", "dim_measure", ["measure_id"]),
    ]:
        rows = rows.join(warehouse.read(spark, dimension).select(key, *attributes), key)
    return rows.select("fact_key", *STAR_KEYS, "facility_id", "measure_id", *LOCATION_COLUMNS, *OWNERSHIP_COLUMNS,
                       "decimal_score", "integer_score", "compared_to_national")


def _lazy_tables(star: QualityStar, staging: TransientFolder, built: dict[str, DataFrame], number) -> dict:
    """Function per table that builds it; the fact takes its dimensions from ``built``."""
    spark = star.hospitals.sparkSession
    return {
        "ods_hospitals": lambda: star.hospitals,
        "ods_readmissions": lambda: number(star.ods_readmissions(), "observation_id", staging.path("readm")),
        "ods_er_wait_times": lambda: number(star.ods_wait_times(), "observation_id", staging.path("waits")),
        "dim_date": lambda: date_dimension(spark, *star.calendar),
        "dim_hospital": lambda: number(
            star.hospitals.select("facility_id", "facility_name", "overall_rating"), "hospital_key",
            staging.path("hospital"),
        ),
        "dim_location": lambda: number(
            star.dim_location.select(*LOCATION_COLUMNS), "location_key", staging.path("location")
        ),
        "dim_ownership": lambda: number(
            star.dim_ownership.select(*OWNERSHIP_COLUMNS), "ownership_key", staging.path("ownership")
        ),
        "dim_measure": lambda: number(measure_dimension(spark), "measure_key", staging.path("measure")),
        "fact_hospital_quality": lambda: number(
            fact_rows(star, built, "_copies"), "fact_key", staging.path("fact"), copies="_copies"
        ),
        "fact_measures": lambda: number(
            fact_rows(star, built, "_copies").select(*STAR_FACT_COLUMNS, "_copies"), "fact_key",
            staging.path("measures"), copies="_copies",
        ),
        "fact_readmissions": star.fact_readmissions,
        "fact_er_wait_times": star.fact_wait_times,
    }
