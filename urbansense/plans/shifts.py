"""When air, traffic and road danger shifted: one table for all monthly series of the study."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbansense.operators import changepoint as C
from urbansense.operators import incidents as I
from urbansense.plans.climate import air_quality_table, study_monthly_means, study_series
from urbansense.plans.danger import rated_incidents
from urbansense.plans.traffic import compared_years, monthly_scores, monthly_volumes
from urbansense.plans.workspace import job_folder, materialize

SERIES_KEYS = ("series", "place")


def monthly_study_series(spark: SparkSession, folder: str) -> DataFrame:
    """``(series, place, month, value)`` of the study months.

    ``series`` is ``pm25`` or ``temperature`` for each city, and ``traffic_score``
    or ``danger_score`` for the whole city of the detectors, whose ``place`` is empty.
    """
    air = study_series(study_monthly_means(air_quality_table(spark, folder)))
    counts = compared_years(spark, folder)
    score = monthly_scores(spark, folder, counts).withColumn("year_month", F.format_string("%04d-%02d", "year", "month"))
    danger = I.road_danger_score(I.monthly_severity(rated_incidents(spark, folder)), monthly_volumes(spark, folder, counts))

    def whole_city(monthly: DataFrame, series: str, value: str) -> DataFrame:
        rows = monthly.where(F.col("year_month").isin(*C.STUDY_MONTHS))
        return rows.select(F.lit(series).alias("series"), F.lit("").alias("place"), F.col("year_month").alias("month"), F.col(value).alias("value"))

    return reduce(
        DataFrame.unionByName,
        [
            air.select(F.col("env").alias("series"), F.col("city").alias("place"), "month", F.col("avgMedian").alias("value")),
            whole_city(score, "traffic_score", "traffic_score"),
            whole_city(danger, "danger_score", "safety_score"),
        ],
    )


def study_shift_dates(spark: SparkSession, folder: str) -> DataFrame:
    """When each monthly series of the study shifted, from what level to what level, and how surely; writes the shift table."""
    out = job_folder(spark, "study_shift_dates", folder)
    series = materialize(monthly_study_series(spark, folder), f"{out}/series")
    dates = C.shift_dates(series, SERIES_KEYS, "month", "value")
    sure = C.change_confidence(series, SERIES_KEYS, "month", "value").select(*SERIES_KEYS, "CI")
    return materialize(dates.join(sure, list(SERIES_KEYS)), f"{out}/shifts")
