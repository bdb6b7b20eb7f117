"""Traffic Score jobs: read the count and limit tables, run the study, write its tables.

Each public function takes a session and the folder holding the source tables,
and returns the job's result as a DataFrame. Jobs that keep a table write it
under ``job_folder`` and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbansense.operators import coverage, matched
from urbansense.operators import traffic as T
from urbansense.operators.compare import BASE_YEAR, LATER_YEAR, year_over_year
from urbansense.operators.changepoint import STUDY_MONTHS, change_confidence
from urbansense.plans.workspace import job_folder, materialize
from urbansense.sources.readers import read_source


def counts_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "traffic_counts")


def compared_years(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of 2019 and 2020, the years that the studies compare; the range reaches the scan."""
    first, after = (F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz") for year in (BASE_YEAR, LATER_YEAR + 1))
    return counts_table(spark, folder).where((F.col("read_date") >= first) & (F.col("read_date") < after))


def limits_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "posted_limits")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return T.clean_counts(counts_table(spark, folder))


def limited_intervals(spark: SparkSession, folder: str, counts: DataFrame | None = None) -> DataFrame:
    """Intervals with their limits, of all counts or of ``counts``; so are the results below."""
    counts = counts_table(spark, folder) if counts is None else counts
    return T.attach_speed_limits(T.interval_totals(counts), limits_table(spark, folder))


def intersection_days(spark: SparkSession, folder: str, counts: DataFrame | None = None) -> DataFrame:
    return T.intersection_day_score(limited_intervals(spark, folder, counts))


def daily_scores(spark: SparkSession, folder: str, counts: DataFrame | None = None) -> DataFrame:
    return T.daily_score(intersection_days(spark, folder, counts))


def monthly_scores(spark: SparkSession, folder: str, counts: DataFrame | None = None) -> DataFrame:
    return T.monthly_score(daily_scores(spark, folder, counts))


def monthly_volumes(spark: SparkSession, folder: str, counts: DataFrame | None = None) -> DataFrame:
    counts = counts_table(spark, folder) if counts is None else counts
    return T.monthly_volume_from_counts(counts, limits_table(spark, folder))


# Jobs ---------------------------------------------------------------------------


def count_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Through-traffic rows with heavy and other vehicles merged; writes the clean table."""
    out = job_folder(spark, "count_cleaning", folder)
    return materialize(cleaned(spark, folder), f"{out}/clean")


def detector_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Clean count rows with their detector's status and position; writes the enriched table."""
    detectors = read_source(spark, folder, "detectors")
    out = job_folder(spark, "detector_enrichment", folder)
    return materialize(T.enrich_with_detectors(cleaned(spark, folder), detectors), f"{out}/enriched")


def combined_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """One total volume and weighted speed per device bin, directions merged."""
    return T.interval_totals(counts_table(spark, folder))


def interval_limit_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Device bins with the posted speed limit attached; writes the merged interval table."""
    out = job_folder(spark, "interval_limit_merge", folder)
    return materialize(limited_intervals(spark, folder), f"{out}/intervals")


def intersection_day_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic Score per intersection and day; writes the table ordered by device and day."""
    out = job_folder(spark, "intersection_day_scores", folder)
    return materialize(
        intersection_days(spark, folder), f"{out}/intersection_day", order_by=["atd_device_id", "day"]
    )


def daily_traffic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide Traffic Score per day; writes one file ordered by day."""
    out = job_folder(spark, "daily_traffic_scores", folder)
    return materialize(daily_scores(spark, folder), f"{out}/daily", order_by=["day"], single_file=True)


def monthly_traffic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic Score per calendar month; writes one file ordered by year and month."""
    out = job_folder(spark, "monthly_traffic_scores", folder)
    return materialize(
        monthly_scores(spark, folder), f"{out}/monthly", order_by=["year", "month"], single_file=True
    )


def monthly_volume_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Through-traffic volume per month at devices with a posted limit; writes one file by month."""
    out = job_folder(spark, "monthly_volume_totals", folder)
    return materialize(monthly_volumes(spark, folder), f"{out}/monthly_volume", order_by=["month"], single_file=True)


def intersection_score_map(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-period Traffic Score per intersection with the detector's position and status."""
    return T.intersection_score_map(intersection_days(spark, folder), read_source(spark, folder, "detectors"))


def year_over_year_traffic_score(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic Score of each month of 2020 against the same month of 2019."""
    return year_over_year(monthly_scores(spark, folder, compared_years(spark, folder)), "year", "month", "traffic_score", "score")


def year_over_year_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Counted volume of each month of 2020 against the same month of 2019, with their ratio."""
    vol = monthly_volumes(spark, folder, compared_years(spark, folder)).select(
        F.substring("month", 1, 4).cast("int").alias("year"),
        F.substring("month", 6, 2).cast("int").alias("month"),
        "total_volume_for_month",
    )
    yoy = year_over_year(vol, "year", "month", "total_volume_for_month", "volume")
    return yoy.select(
        "month", "volume_2019", "volume_2020", F.try_divide("volume_2020", "volume_2019").alias("ratio")
    )


def study_period_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles counted in January to October of 2019 and of 2020 at devices with a limit."""
    vol = monthly_volumes(spark, folder, compared_years(spark, folder))
    year = F.substring("month", 1, 4).cast("int")
    month_no = F.substring("month", 6, 2).cast("int")
    return (
        vol.where(year.isin(2019, 2020) & month_no.between(1, 10))
        .groupBy(year.alias("year"))
        .agg(F.sum("total_volume_for_month").alias("total_volume"), F.count(F.lit(1)).alias("n_months"))
    )


def intersection_score_shift(spark: SparkSession, folder: str) -> DataFrame:
    """CUSUM shift confidence of each intersection's monthly Traffic Score over the study months."""
    monthly = T.monthly_intersection_score(intersection_days(spark, folder, compared_years(spark, folder)))
    series = monthly.where(F.col("month").isin(*STUDY_MONTHS) & F.col("traffic_score").isNotNull())
    conf = change_confidence(series, ["atd_device_id", "intersection_name"], "month", "traffic_score")
    return conf.select("atd_device_id", "intersection_name", "m", "mean", "S_diff", "num_bootstraps", "CI")


def monthly_score_shift(spark: SparkSession, folder: str) -> DataFrame:
    """CUSUM shift confidence of the city-wide monthly Traffic Score over the study months."""
    monthly = monthly_scores(spark, folder, compared_years(spark, folder))
    series = monthly.where(
        F.col("year").isin(2019, 2020) & F.col("month").between(1, 10) & F.col("traffic_score").isNotNull()
    ).select(F.lit("city").alias("_series"), (F.col("year") * 100 + F.col("month")).alias("ym"), "traffic_score")
    conf = change_confidence(series, ["_series"], "ym", "traffic_score")
    return conf.select("m", "mean", "S_diff", "num_bootstraps", "CI")


def traffic_score_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic study from raw counts and posted limits to the monthly Traffic Score.

    Every stage is written as a table and the next stage reads it back, so a
    rerun replaces every table and a failure in a later stage restarts from the
    last stored one.
    """
    out = job_folder(spark, "traffic_score_end_to_end", folder)
    return run_traffic_study(counts_table(spark, folder), limits_table(spark, folder), out, replace=True)


def run_traffic_study(
    counts: DataFrame, limits: DataFrame, out: str, fmt: str = "parquet", replace: bool = False
) -> DataFrame:
    """Write clean, interval, intersection-day, daily and monthly tables under ``out``.

    Existing tables under ``out`` make the run fail unless ``replace`` is set.
    """
    # Text with line breaks or without characters doesn't survive CSV, so only the report is written in ``fmt``.
    opts = dict(replace=replace)
    clean = materialize(T.clean_counts(counts), f"{out}/clean", **opts)
    intervals = materialize(T.attach_speed_limits(T.combine_intervals(clean), limits), f"{out}/intervals", **opts)
    days = materialize(
        T.intersection_day_score(intervals), f"{out}/intersection_day", order_by=["atd_device_id", "day"], **opts
    )
    daily = materialize(T.daily_score(days), f"{out}/daily", order_by=["day"], single_file=True, **opts)
    return materialize(T.monthly_score(daily), f"{out}/monthly", fmt, order_by=["year", "month"], single_file=True, **opts)

def count_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late through-traffic count rows arrive, per month of their bin."""
    return T.arrival_lag(counts_table(spark, folder))


def heavy_vehicle_share(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-vehicle share of counted through volume per device, intersection and month."""
    return T.heavy_vehicle_share(counts_table(spark, folder))


def score_with_effective_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly Traffic Score where each bin uses the registry limit in force on its day.

    A device re-surveyed with a new limit contributes each bin once, against
    the limit effective at the time, rather than once per registry row.
    """
    limited = T.attach_effective_limits(T.interval_totals(counts_table(spark, folder)), limits_table(spark, folder))
    return T.monthly_score(T.daily_score(T.intersection_day_score(limited)))


def detector_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of whole days in which a detector delivered nothing."""
    return coverage.detector_outages(counts_table(spark, folder), read_source(spark, folder, "detectors"))


def through_volume_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's through traffic the Traffic Score uses, and which rule drops the rest."""
    return coverage.through_volume_accounting(counts_table(spark, folder), limits_table(spark, folder))


def peak_hour_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest hour of each detector and its share of traffic, in 2019 and in 2020."""
    return coverage.peak_hours(compared_years(spark, folder), BASE_YEAR, LATER_YEAR)


def traffic_score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly Traffic Score as it stood 1, 7 and 30 days after the month's end and as it stands now."""
    return T.score_revisions(counts_table(spark, folder), limits_table(spark, folder))


def matched_traffic_change(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and speed of 2019 and 2020 where a detector counted in the same month, weekday and hour of both."""
    return matched.matched_traffic_change(compared_years(spark, folder), BASE_YEAR, LATER_YEAR)
