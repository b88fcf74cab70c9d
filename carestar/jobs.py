"""Jobs over a folder of feed tables: each takes (spark, input_dir) and returns a DataFrame.

``input_dir`` holds ``hospital_general``, ``unplanned_visits``, ``timely_care``
and ``feed_files`` as Parquet. Analyses build the star from the feeds, check
the hospitals and the calendar references first (failing on a violation) and
return the answer. Jobs that publish tables write them under
``carestar.session.job_folder`` and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.keys import number_as_written
from carestar.operators.tables import TransientFolder, write_table
from carestar.plans import analyses, audits, comparisons, dashboard, expectation, graph, history, refresh, staging, warehouse
from carestar.plans.star import QualityStar
from carestar.session import checkpoint_dir, job_folder
from carestar.sources.feed_lines import FEED_LINES_SCHEMA
from carestar.sources.feeds import READMISSION_COLUMNS, TIMELY_CARE_COLUMNS, Feeds, feed_schema
from carestar.streaming import feed_load, results
from carestar.streaming.sources import parquet_stream


def quality_star(
    spark: SparkSession,
    input_dir: str,
    location_match: str = "city_state",
    readmissions: bool = True,
    waits: bool = True,
) -> QualityStar:
    """The star over the feeds of ``input_dir``, validated for the measures a job reads."""
    star = QualityStar.from_feeds(Feeds.from_dir(spark, input_dir), location_match)
    return star.validate(readmissions=readmissions, waits=waits)


def readmission_by_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readmission scores per star rating (hospitals, exact mean, min, max), highest rating first."""
    return analyses.readmission_by_rating(quality_star(spark, input_dir, waits=False))


def flagship_readmission_by_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """From the hospital and readmission feeds straight to readmission scores by star rating.

    The hospital table is checked first; the job fails when a check fails.
    """
    return analyses.readmission_by_rating(quality_star(spark, input_dir, waits=False))


def readmission_by_rating_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readmission scores per star rating on a fact without location fan-out (one fact row per observation)."""
    return analyses.readmission_by_rating(quality_star(spark, input_dir, "exact", waits=False))


def approx_hospitals_by_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readmission scores per star rating with a HyperLogLog estimate of distinct hospitals, for very large facts."""
    return analyses.approx_hospitals_by_rating(quality_star(spark, input_dir, waits=False))


def readmission_by_ownership(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readmission scores per ownership type, lowest mean first."""
    return analyses.readmission_by_ownership(quality_star(spark, input_dir, waits=False))


def ownership_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readmission mean per state and ownership type next to the state's own mean."""
    return analyses.ownership_by_state(quality_star(spark, input_dir, waits=False))


def er_wait_by_hospital_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Emergency-department minutes per hospital type: hospitals, exact mean and worst value."""
    return analyses.er_wait_by_hospital_type(quality_star(spark, input_dir, readmissions=False))


def approx_wait_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of emergency-department minutes per hospital type."""
    return analyses.approx_wait_quantiles(quality_star(spark, input_dir, readmissions=False))


def er_wait_by_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Emergency minutes of hospitals worse than national on readmission against all other rated comparisons."""
    return analyses.er_wait_by_cohort(quality_star(spark, input_dir))


def er_wait_by_cohort_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cohort comparison on a fact without location fan-out."""
    return analyses.er_wait_by_cohort(quality_star(spark, input_dir, "exact"))


def cohort_pair_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per hospital, the readmission-and-wait row pairs it adds to the cohort comparison (its weight)."""
    return analyses.cohort_pair_weights(quality_star(spark, input_dir))


def high_rating_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readmission fact rows of hospitals rated four stars or more that are worse than national."""
    return analyses.high_rating_outliers(quality_star(spark, input_dir, waits=False))


def outlier_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of high-rating outlier fact rows and of distinct hospitals among them."""
    return analyses.outlier_count(quality_star(spark, input_dir, waits=False))


def outlier_count_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """The outlier counts on a fact without location fan-out."""
    return analyses.outlier_count(quality_star(spark, input_dir, "exact", waits=False))


def rating_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Relative gap, in percent, between the one-star and five-star mean readmission scores."""
    star = quality_star(spark, input_dir, waits=False)
    return analyses.rating_gap(analyses.readmission_by_rating(star))


def readmission_by_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readmission fact rows, hospitals and mean score per calendar quarter of the period end."""
    return analyses.readmission_by_quarter(quality_star(spark, input_dir, waits=False))


def readmission_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readmission fact rows, hospitals and scores per state of the fact rows' locations."""
    return analyses.readmission_by_state(quality_star(spark, input_dir, waits=False))


def er_wait_by_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Emergency-department minutes per calendar quarter of the period end."""
    return analyses.er_wait_by_quarter(quality_star(spark, input_dir, readmissions=False))


def hospital_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per hospital in the fact: rating, fact rows and mean of each measure, and whether any comparison is worse."""
    return analyses.hospital_scorecard(quality_star(spark, input_dir))


def quality_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether star rating, readmission score and emergency minutes move together across hospitals."""
    return comparisons.quality_correlations(quality_star(spark, input_dir))


def expected_readmission(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every hospital's readmission mean next to what its rating, type, ownership and state let expect."""
    return expectation.expected_readmission(quality_star(spark, input_dir, waits=False))


def readmission_vs_wait_by_hospital(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per hospital, its share of worse comparisons and its readmission mean next to its emergency minutes."""
    return comparisons.readmission_vs_wait(quality_star(spark, input_dir))


def quality_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The headline findings in one table of nine (finding, value) rows."""
    return analyses.quality_findings(quality_star(spark, input_dir))


# Audits ----------------------------------------------------------------------------


def _feeds(spark: SparkSession, input_dir: str) -> Feeds:
    return Feeds.from_dir(spark, input_dir)


def duplicate_facility_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Primary-key check of the hospital feed: facility ids that are NULL or occur more than once."""
    return audits.duplicate_facility_ids(_feeds(spark, input_dir))


def missing_required_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of NULL rows in every required feed column."""
    return audits.missing_required_fields(_feeds(spark, input_dir))


def overlong_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feed values wider than the typed warehouse column they load into, per checked column."""
    return audits.overlong_feed_values(_feeds(spark, input_dir))


def orphan_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Kept-measure observations whose facility is not in the hospital feed."""
    return audits.orphan_observations(_feeds(spark, input_dir))


def duplicate_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact repeated rows in the two observation feeds (which the warehouse keeps)."""
    return audits.duplicate_observations(_feeds(spark, input_dir))


def text_variant_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospital attribute values spelled several ways that differ only in case or trailing spaces."""
    return audits.text_variant_groups(_feeds(spark, input_dir))


def measure_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per measure of both observation feeds: rows, hospitals and how scores split by kind.

    Kinds: numbers, the 'Not Available' sentinel, missing and junk.
    """
    return audits.measure_profile(_feeds(spark, input_dir))


def score_value_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """How every distinct raw score text reads as a decimal rate and as integer minutes."""
    return audits.score_value_dictionary(_feeds(spark, input_dir))


def end_date_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """How every distinct raw end date parses, its calendar key and whether it is in the calendar."""
    return audits.end_date_dictionary(_feeds(spark, input_dir))


def calendar_from_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar spanning the observed period end dates of the kept observations."""
    return audits.calendar_from_data(QualityStar.from_feeds(_feeds(spark, input_dir)))


def location_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per hospital with a city: location rows its city and state match, and the fact rows that makes."""
    return audits.location_fanout_audit(QualityStar.from_feeds(_feeds(spark, input_dir)))


def dropped_observation_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospitals whose observations never reach the fact because city, type or ownership is missing."""
    return audits.dropped_observation_audit(QualityStar.from_feeds(_feeds(spark, input_dir)))


def integrity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every load check with its number of violating rows, without failing."""
    feeds = _feeds(spark, input_dir)
    return audits.integrity_report(QualityStar.from_feeds(feeds), feeds)


def fact_date_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows whose date key has no calendar row (a non-empty result fails the fact load)."""
    return audits.fact_date_orphans(QualityStar.from_feeds(_feeds(spark, input_dir)))


# Jobs that publish tables ------------------------------------------------------------


def _publish(spark: SparkSession, input_dir: str, job: str, tables: list[str], location_match: str = "city_state"):
    star = QualityStar.from_feeds(_feeds(spark, input_dir), location_match)
    return warehouse.publish(star, job_folder(spark, input_dir, job), tables)


def ods_hospitals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate and write the typed hospital table; returns what was written."""
    return _publish(spark, input_dir, "ods_hospitals", ["ods_hospitals"]).read(spark, "ods_hospitals")


def ods_readmissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the typed readmission observations of known hospitals with dense observation ids."""
    return _publish(spark, input_dir, "ods_readmissions", ["ods_readmissions"]).read(spark, "ods_readmissions")


def ods_er_wait_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the typed emergency-department observations of known hospitals with dense observation ids."""
    return _publish(spark, input_dir, "ods_er_wait_times", ["ods_er_wait_times"]).read(spark, "ods_er_wait_times")


def dim_hospital(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the hospital dimension (dense hospital keys, checked unique)."""
    return _publish(spark, input_dir, "dim_hospital", ["dim_hospital"]).read(spark, "dim_hospital")


def dim_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the location dimension: distinct city, state, ZIP and county of hospitals with a city."""
    return _publish(spark, input_dir, "dim_location", ["dim_location"]).read(spark, "dim_location")


def dim_ownership(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the ownership dimension: distinct hospital type and ownership where the type is present."""
    return _publish(spark, input_dir, "dim_ownership", ["dim_ownership"]).read(spark, "dim_ownership")


def fact_readmissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the readmission fact rows, only when every date key is in the calendar."""
    return _publish(spark, input_dir, "fact_readmissions", ["fact_readmissions"]).read(spark, "fact_readmissions")


def fact_er_wait_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the wait-time fact rows, only when every date key is in the calendar."""
    return _publish(spark, input_dir, "fact_er_wait_times", ["fact_er_wait_times"]).read(
        spark, "fact_er_wait_times"
    )


def warehouse_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate and write all nine warehouse tables; returns the written fact."""
    return _publish(spark, input_dir, "warehouse_build", warehouse.WAREHOUSE_TABLES).quality_fact(spark)


def warehouse_build_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """As warehouse_build, matching locations on city, state, ZIP and county (one fact row per observation)."""
    built = _publish(spark, input_dir, "warehouse_build_exact", warehouse.WAREHOUSE_TABLES, "exact")
    return built.quality_fact(spark)


# Transfer graph ----------------------------------------------------------------------


def _validated_hospitals(spark: SparkSession, input_dir: str) -> DataFrame:
    star = QualityStar.from_feeds(_feeds(spark, input_dir)).validate(readmissions=False, waits=False)
    return star.hospitals


def graph_nodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the node table of the transfer graph; returns it."""
    path = job_folder(spark, input_dir, "graph_nodes") + "/graph_nodes"
    write_table(graph.graph_nodes(_validated_hospitals(spark, input_dir)), path)
    return spark.read.parquet(path)


def graph_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the edge table of the transfer graph (low-rated to high-rated hospitals of a state); returns it."""
    nodes = graph.graph_nodes(_validated_hospitals(spark, input_dir))
    path = job_folder(spark, input_dir, "graph_edges") + "/graph_edges"
    write_table(graph.graph_edges(nodes), path)
    return spark.read.parquet(path)


def nearest_transfer_hub(spark: SparkSession, input_dir: str) -> DataFrame:
    """The nearest receiving hub of every low-rated hospital, with those that have none."""
    return graph.nearest_hubs(graph.graph_nodes(_validated_hospitals(spark, input_dir)))


def graph_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hop match over the transfer graph with both hospitals' names and ratings."""
    nodes = graph.graph_nodes(_validated_hospitals(spark, input_dir))
    return graph.match_rows(graph.transfer_pairs(nodes), graph.edge_count_by_region(nodes))


def transfer_graph_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write nodes and edges, then return the one-hop match read from the written tables."""
    folder = job_folder(spark, input_dir, "transfer_graph_build")
    nodes = graph.graph_nodes(_validated_hospitals(spark, input_dir))
    write_table(nodes, folder + "/graph_nodes")
    written_nodes = spark.read.parquet(folder + "/graph_nodes")
    write_table(graph.graph_edges(written_nodes), folder + "/graph_edges")
    return graph.graph_match(written_nodes, spark.read.parquet(folder + "/graph_edges"))


def edge_count_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per state, the hospitals that can send and receive transfers and the edges they make."""
    return graph.edge_count_by_state(graph.graph_nodes(_validated_hospitals(spark, input_dir)))


def hub_inbound_transfers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per receiving hub, how many low-rated hospitals of its state could transfer to it."""
    return graph.hub_inbound_transfers(graph.graph_nodes(_validated_hospitals(spark, input_dir)))


# Staging of delivered files ------------------------------------------------------------


def _feed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return staging.read_feed_files(spark, input_dir.rstrip("/") + "/feed_files.parquet")


def stage_hospitals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse delivered hospital CSV files into the 38-column text feed."""
    return staging.stage(_feed_files(spark, input_dir), "hospital_general")


def stage_readmissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse delivered readmission CSV files into the 20-column text feed."""
    return staging.stage(_feed_files(spark, input_dir), "unplanned_visits")


def stage_timely_care(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse delivered timely-care CSV files into the 16-column text feed."""
    return staging.stage(_feed_files(spark, input_dir), "timely_care")


def malformed_feed_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivered feed lines that do not parse into their feed's number of fields."""
    return staging.malformed_feed_lines(_feed_files(spark, input_dir))


def feed_csv_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the three staged feeds and a per-file report of deliveries, status and row counts."""
    return staging.ingest(spark, _feed_files(spark, input_dir), job_folder(spark, input_dir, "feed_csv_ingest"))


def warehouse_build_from_files(spark: SparkSession, input_dir: str, files: dict[str, str] | None = None) -> DataFrame:
    """Stage one delivered file per feed (default: the latest loadable one) and build the warehouse from it."""
    feed_files = _feed_files(spark, input_dir)
    chosen = files or staging.latest_loadable_files(feed_files)
    star = QualityStar.from_feeds(staging.feeds_from_files(feed_files, chosen))
    built = warehouse.publish(star, job_folder(spark, input_dir, "warehouse_build_from_files"))
    return built.quality_fact(spark)


def warehouse_build_from_csv(
    spark: SparkSession, hospital_csv: str, readmission_csv: str, timely_care_csv: str
) -> DataFrame:
    """Build the warehouse from three CSV paths: hospitals, readmissions and timely care; returns the fact.

    The files are parsed once into a transient folder, from which the checks and all tables are made.
    """
    paths = (hospital_csv, readmission_csv, timely_care_csv)
    folder = job_folder(spark, "\n".join(paths), "warehouse_build_from_csv")
    with TransientFolder(spark, checkpoint_dir(spark)) as loaded:
        star = QualityStar.from_feeds(Feeds.from_csv(spark, *paths).stored(loaded.root))
        built = warehouse.publish(star, folder, number=number_as_written)
    return built.quality_fact(spark)


def warehouse_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Take in the feed files delivered since the last refresh and publish the warehouse anew; returns the fact."""
    folder = job_folder(spark, input_dir, "warehouse_refresh")
    current = refresh.refresh(spark, _feed_files(spark, input_dir), folder)
    if current is None:
        return spark.createDataFrame([], warehouse.FACT_SCHEMA).drop(*warehouse.DIMENSION_KEYS)
    return current.quality_fact(spark)


def findings_by_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish one warehouse release per year of deliveries and show the headline findings of each."""
    releases = refresh.yearly_releases(
        spark, _feed_files(spark, input_dir), job_folder(spark, input_dir, "findings_by_release"),
        {"quality_findings": analyses.quality_findings},
    )
    found = [
        built.read(spark, "quality_findings").select(F.lit(year).alias("release_year"), "finding", "value")
        for year, built in sorted(releases.items())
    ]
    none = spark.createDataFrame([], "release_year int, finding string, value decimal(12,2)")
    return reduce(DataFrame.unionByName, found, none)


def _from_deliveries(spark: SparkSession, input_dir: str, table: str, build) -> DataFrame:
    return history.refreshed(spark, _feed_files(spark, input_dir), job_folder(spark, input_dir, table), table, build)


def hospital_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every past version of each hospital's name, place, ownership and rating, with the days it was valid."""
    return _from_deliveries(spark, input_dir, "hospital_history", history.hospital_versions)


def current_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per hospital, measure and period end: the score first reported, the current one and whether it was restated."""
    return _from_deliveries(spark, input_dir, "current_scores", history.current_scores)


def stable_dimension_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keys of hospitals, locations and ownerships that later deliveries never change."""
    return _from_deliveries(spark, input_dir, "dimension_keys", history.lasting_keys)


def star_schema_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the dimensions and a fact of keys and measures; returns its rows with the attributes found by key."""
    return warehouse.star_rows(spark, _published_star(spark, input_dir, "star_schema_build"))


def dashboard_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the star and write its summary by measure, quarter, state, type, ownership and rating."""
    star = _published_star(spark, input_dir, "dashboard_summary")
    write_table(dashboard.dashboard_summary(spark, star), star.path("dashboard_summary"))
    return star.read(spark, "dashboard_summary")


def _published_star(spark: SparkSession, input_dir: str, job: str) -> warehouse.Warehouse:
    return warehouse.publish_star(QualityStar.from_feeds(_feeds(spark, input_dir)), job_folder(spark, input_dir, job))


# Streaming ------------------------------------------------------------------------------


def incremental_feed_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream feed files into the staged feeds, each file once, restartable; returns everything loaded."""
    folder = job_folder(spark, input_dir, "incremental_feed_load")
    lines = parquet_stream(spark, input_dir.rstrip("/") + "/feed_files.parquet", FEED_LINES_SCHEMA)
    feed_load.start_feed_load(lines, folder + "/output", folder + "/checkpoint").awaitTermination()
    return feed_load.loaded_feed_rows(spark, folder + "/output")


def stream_er_wait_by_hospital_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep emergency minutes by hospital type current while wait-time rows stream in."""
    folder = job_folder(spark, input_dir, "stream_er_wait_by_hospital_type")
    star = QualityStar.from_feeds(_feeds(spark, input_dir)).validate(readmissions=False, waits=False)
    source = parquet_stream(spark, input_dir.rstrip("/") + "/timely_care.parquet", feed_schema(TIMELY_CARE_COLUMNS))
    results.start_wait_by_type(star, source, folder + "/result", folder + "/checkpoint").awaitTermination()
    return results.read_result(spark, folder + "/result").orderBy(F.col("avg_er_wait_time_minutes").desc())


def stream_outlier_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append an alert per high-rating outlier fact row as readmission rows stream in."""
    folder = job_folder(spark, input_dir, "stream_outlier_alerts")
    star = QualityStar.from_feeds(_feeds(spark, input_dir)).validate(readmissions=False, waits=False)
    source = parquet_stream(
        spark, input_dir.rstrip("/") + "/unplanned_visits.parquet", feed_schema(READMISSION_COLUMNS)
    )
    results.start_outlier_alerts(star, source, folder + "/alerts", folder + "/checkpoint").awaitTermination()
    return results.read_result(spark, folder + "/alerts")
