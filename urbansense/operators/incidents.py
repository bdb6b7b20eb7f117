"""Road Danger Score operators: incident reports rated by severity per counted vehicle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbansense.functions.expressions import month_key, ratio

# Incident types left out of the danger study, matched exactly.
EXCLUDED_ISSUES = ("BLOCKED DRIV/ HWY", "BOAT ACCIDENT", "LOOSE LIVESTOCK", "N / HZRD TRFC VIOL")
# Incident types of severity 3 (fatal or pedestrian) and 2 (injury); every other type is 1.
SEVERITY_3_ISSUES = ("TRAFFIC FATALITY", "FLEET ACC/ FATAL", "AUTO/ PED", "Crash Urgent")
SEVERITY_2_ISSUES = ("COLLISION WITH INJURY", "COLLISN/ LVNG SCN", "FLEET ACC/ INJURY")
DEFAULT_SEVERITY = 1
# Danger is expressed per this many counted vehicles.
VEHICLES_PER_SCORE = 10_000


# Incidents count for a detector when they lie within this distance of it, in metres.
NEAR_DETECTOR_M = 300.0


def clean_incidents(incidents: DataFrame, excluded: Sequence[str] = EXCLUDED_ISSUES) -> DataFrame:
    """Reports with a type that is not excluded, with their ``yyyy-MM`` month.

    Matching is exact (case and spaces count). Repeated rows and later status
    rows of a report all stay.
    """
    issue = F.col("issue_reported")
    return incidents.where(issue.isNotNull() & ~issue.isin(*excluded)).select(
        "traffic_report_id",
        "published_date",
        "issue_reported",
        month_key("published_date").alias("year_month"),
    )


# What is kept of a report; its latest row is the maximum of rows that start with the status time.
LATEST_FIELDS = (
    "traffic_report_status_date_time",
    "published_date",
    "issue_reported",
    "address",
    "latitude",
    "longitude",
    "traffic_report_status",
)


def latest_reports(incidents: DataFrame) -> DataFrame:
    """One row per report: that with the latest status time."""
    latest = incidents.groupBy("traffic_report_id").agg(F.max(F.struct(*LATEST_FIELDS)).alias("_latest"))
    return latest.select("traffic_report_id", "_latest.*")


def located_incidents(incidents: DataFrame, excluded: Sequence[str] = EXCLUDED_ISSUES) -> DataFrame:
    """Kept incident rows with a position, rated by severity."""
    issue = F.col("issue_reported")
    kept = incidents.where(issue.isNotNull() & ~issue.isin(*excluded))
    return kept.select(
        "traffic_report_id",
        "published_date",
        "latitude",
        "longitude",
        month_key("published_date").alias("year_month"),
        severity_level().cast("int").alias("severity_level"),
    )


def severity_by_place(located: DataFrame) -> DataFrame:
    """Number and severity of the rows of ``located_incidents`` at each position ``(lat0, lon0)``.

    Busy junctions have many reports at one position, which are then placed on the map once.
    """
    return located.groupBy(F.col("latitude").alias("lat0"), F.col("longitude").alias("lon0")).agg(
        F.count(F.lit(1)).alias("n_incidents"), F.sum("severity_level").cast("bigint").alias("severity_sum")
    )


def severity_level(
    issue: str = "issue_reported",
    level_3: Sequence[str] = SEVERITY_3_ISSUES,
    level_2: Sequence[str] = SEVERITY_2_ISSUES,
    default: int = DEFAULT_SEVERITY,
):
    """Severity 3, 2 or ``default`` of an incident type, by exact match."""
    c = F.col(issue)
    return F.when(c.isin(*level_3), F.lit(3)).when(c.isin(*level_2), F.lit(2)).otherwise(F.lit(default))


def incident_severity(cleaned: DataFrame) -> DataFrame:
    """Add ``severity_level`` to cleaned incident rows."""
    return cleaned.withColumn("severity_level", severity_level().cast("int"))


def monthly_severity(rated: DataFrame) -> DataFrame:
    """Sum of severity levels per ``year_month``; every row counts."""
    return rated.groupBy("year_month").agg(F.sum("severity_level").cast("bigint").alias("severity_sum"))


def road_danger_score(severity: DataFrame, volume: DataFrame, per: int = VEHICLES_PER_SCORE) -> DataFrame:
    """Severity per ``per`` counted vehicles for months present on both sides.

    Higher means more dangerous. NULL when the month's volume is NULL or 0.
    """
    vol = volume.withColumnRenamed("month", "year_month")
    return severity.join(vol, "year_month", "inner").select(
        "year_month",
        "severity_sum",
        "total_volume_for_month",
        (ratio("severity_sum", "total_volume_for_month") * F.lit(per)).alias("safety_score"),
    )


def detector_danger(
    near: DataFrame, volumes: DataFrame, per: int = VEHICLES_PER_SCORE, keys: Sequence[str] = ("atd_device_id",)
) -> DataFrame:
    """Severity of nearby incidents per ``per`` vehicles counted at each detector.

    ``near`` holds (detector, incident row) pairs with ``severity_level``;
    ``volumes`` the counted volume per ``keys`` as ``total_volume``. Groups with
    counts but no nearby incident score 0.
    """
    sev = near.groupBy(*keys).agg(
        F.sum("severity_level").cast("bigint").alias("severity_sum"), F.count(F.lit(1)).alias("n_incidents")
    )
    joined = volumes.join(sev, list(keys), "left")
    severity = F.coalesce("severity_sum", F.lit(0).cast("bigint"))
    return joined.select(
        *keys,
        severity.alias("severity_sum"),
        F.coalesce("n_incidents", F.lit(0).cast("bigint")).alias("n_incidents"),
        "total_volume",
        (ratio(severity, "total_volume") * F.lit(per)).alias("danger_score"),
    )