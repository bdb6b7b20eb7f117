"""Road Danger Score jobs: incident reports against counted through traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbansense.functions.expressions import month_key
from urbansense.operators import events
from urbansense.operators import geo as G
from urbansense.operators import incidents as I
from urbansense.operators import traffic as T
from urbansense.operators.compare import year_over_year
from urbansense.operators.matched import incident_slowdown as slowdown
from urbansense.plans.traffic import compared_years, counts_table, limits_table, monthly_volumes
from urbansense.plans.workspace import job_folder, materialize
from urbansense.sources.readers import read_source


def incidents_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "incident_reports")


def rated_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return I.incident_severity(I.clean_incidents(incidents_table(spark, folder)))


def incident_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Incident reports of kept types, with their month."""
    return I.clean_incidents(incidents_table(spark, folder))


def incident_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Kept incident reports with their severity level."""
    return rated_incidents(spark, folder)


def monthly_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of incident severity per month."""
    return I.monthly_severity(rated_incidents(spark, folder))


def _danger_table(
    severity: DataFrame, volume: DataFrame, path: str, fmt: str = "parquet", replace: bool = True
) -> DataFrame:
    danger = I.road_danger_score(severity, volume)
    by_year = danger.withColumn("year", F.substring("year_month", 1, 4))
    write_opts = dict(partition_by=["year"], single_file=True, order_by=["year_month"])
    return materialize(by_year, path, fmt, replace=replace, **write_opts).drop("year")


def road_danger_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Road Danger Score per month; writes the danger table with one file per year."""
    out = job_folder(spark, "road_danger_scores", folder)
    severity = I.monthly_severity(rated_incidents(spark, folder))
    return _danger_table(severity, monthly_volumes(spark, folder), f"{out}/danger")


def road_danger_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The danger study from raw counts, limits and incident reports.

    Writes the monthly volume table, then the danger table with one file per
    year, read from the stored volumes.
    """
    out = job_folder(spark, "road_danger_end_to_end", folder)
    return run_danger_study(
        counts_table(spark, folder), limits_table(spark, folder), incidents_table(spark, folder), out, replace=True
    )


def run_danger_study(
    counts: DataFrame,
    limits: DataFrame,
    incidents: DataFrame,
    out: str,
    fmt: str = "parquet",
    replace: bool = False,
) -> DataFrame:
    """Write the monthly volume and danger tables under ``out``; return the danger rows.

    The monthly volume equals that of the cleaned, limit-joined intervals, but
    is summed straight from the counts per device and month, so the large clean
    and interval tables are neither shuffled twice nor written. Existing tables
    under ``out`` make the run fail unless ``replace`` is set.
    """
    volume = materialize(
        T.monthly_volume_from_counts(counts, limits),
        f"{out}/monthly_volume",
        order_by=["month"],
        single_file=True,
        replace=replace,
    )
    severity = I.monthly_severity(I.incident_severity(I.clean_incidents(incidents)))
    return _danger_table(severity, volume, f"{out}/danger", fmt, replace)

def year_over_year_danger_score(spark: SparkSession, folder: str) -> DataFrame:
    """Road Danger Score of each month of 2020 against the same month of 2019."""
    danger = I.road_danger_score(I.monthly_severity(rated_incidents(spark, folder)), monthly_volumes(spark, folder, compared_years(spark, folder)))
    monthly = danger.select(
        F.substring("year_month", 1, 4).cast("int").alias("year"),
        F.substring("year_month", 6, 2).cast("int").alias("month"),
        "safety_score",
    )
    return year_over_year(monthly, "year", "month", "safety_score", "safety")


def intersection_incident_danger(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of incidents within 300 m of each detector per 10,000 vehicles it counted.

    Every kept incident row with a position counts, repeated rows included, for
    every detector it lies near. Devices are those with counted through volume
    and a detector position.
    """
    detectors = read_source(spark, folder, "detectors")
    near = G.points_near_detectors(detectors, I.located_incidents(incidents_table(spark, folder)), I.NEAR_DETECTOR_M)
    volumes = (
        counts_table(spark, folder)
        .where(F.col("movement") == F.lit(T.THROUGH_MOVEMENT))
        .groupBy("atd_device_id")
        .agg(F.sum("volume").alias("total_volume"))
    )
    located = G.detector_points(detectors).select("atd_device_id")
    return I.detector_danger(near, volumes.join(located, "atd_device_id", "inner"))


def monthly_intersection_incident_danger(spark: SparkSession, folder: str) -> DataFrame:
    """Per detector and month, severity of incidents within 300 m per 10,000 vehicles it counted.

    Incidents count in the month they were published; a detector-month
    appears when the detector counted through traffic that month.
    """
    detectors = read_source(spark, folder, "detectors")
    near = G.points_near_detectors(detectors, I.located_incidents(incidents_table(spark, folder)), I.NEAR_DETECTOR_M)
    volumes = (
        counts_table(spark, folder)
        .where(F.col("movement") == F.lit(T.THROUGH_MOVEMENT))
        .groupBy("atd_device_id", month_key("read_date").alias("year_month"))
        .agg(F.sum("volume").alias("total_volume"))
    )
    located = G.detector_points(detectors).select("atd_device_id")
    return I.detector_danger(near, volumes.join(located, "atd_device_id", "inner"), keys=("atd_device_id", "year_month"))


def road_severity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and their severity per road: each located incident belongs to the nearest road within 900 m.

    Positions are first looked up close by; only those without a road there, written
    in between, are searched for at full reach.
    """
    out = job_folder(spark, "road_severity_totals", folder)
    roads = read_source(spark, folder, "road_ways")
    nodes = G.road_nodes(roads)
    places = G.located(I.severity_by_place(I.located_incidents(incidents_table(spark, folder))))
    first = materialize(G.nearest_way(places, nodes, G.FIRST_REACH_M, G.FIRST_CELL_DEG), f"{out}/first_reach")
    rest = G.nearest_way(first.where("way_id is null").drop("way_id"), nodes, G.RING_RADII_M[-1])
    found = first.unionByName(rest).where("way_id is not null")
    totals = found.groupBy("way_id").agg(F.sum("n_incidents").alias("n_incidents"), F.sum("severity_sum").alias("severity_sum"))
    return totals.join(roads.select("way_id", "name", "highway"), "way_id").select("way_id", "name", "highway", "n_incidents", "severity_sum")


def incident_slowdown(spark: SparkSession, folder: str) -> DataFrame:
    """Speed at detectors within 900 m in the hour after each incident, against the usual speed at that weekday and time."""
    reports = I.located_incidents(I.latest_reports(incidents_table(spark, folder)))
    near = G.points_near_detectors(read_source(spark, folder, "detectors"), reports, G.RING_RADII_M[-1])
    return slowdown(near, counts_table(spark, folder))


def distinct_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents behind the reports: those within 300 m and 30 minutes of each other, directly or through others, are one."""
    out = job_folder(spark, "distinct_incidents", folder)
    reports = I.latest_reports(incidents_table(spark, folder))
    kept = I.clean_incidents(reports).select("traffic_report_id")
    rated = reports.join(kept, "traffic_report_id", "left_semi").withColumn("severity_level", I.severity_level().cast("int"))
    grouped = materialize(events.close_groups(rated), f"{out}/groups")
    # Each step is written, so that the next one starts from stored rows; their number grows with the logarithm of the longest chain.
    links, step, before = materialize(events.group_links(grouped), f"{out}/links_0"), 0, None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before, step = now, step + 1
        links = materialize(events.drawn_together(links), f"{out}/links_{step}")
    incidents = grouped.join(links, F.col("group") == F.col("a"), "left").groupBy(F.coalesce("b", "group").alias("incident_id"))
    return incidents.agg(
        F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"),
        F.count(F.lit(1)).alias("n_reports"),
        F.max("severity_level").alias("severity_level"),
    )
