"""How complete the counts are, and when in the day traffic peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbansense.functions.expressions import month_key
from urbansense.operators.traffic import THROUGH_MOVEMENT


def detector_outages(counts: DataFrame, detectors: DataFrame) -> DataFrame:
    """Runs of whole days without any row of a device, between two days that have some.

    The window runs over a device's days, not its rows.
    """
    days = counts.select("atd_device_id", F.col("read_date").cast("date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("atd_device_id").orderBy("day"))
    gaps = days.withColumn("next_day", following).where(F.datediff("next_day", "day") > 1)
    status = detectors.select(F.col("detector_id").alias("atd_device_id"), "detector_status")
    return gaps.join(status, "atd_device_id", "left").select(
        "atd_device_id",
        F.date_add("day", 1).alias("first_day"),
        F.date_sub("next_day", 1).alias("last_day"),
        (F.datediff("next_day", "day") - 1).cast("bigint").alias("n_days"),
        "detector_status",
    )


def through_volume_accounting(counts: DataFrame, limits: DataFrame, movement: str = THROUGH_MOVEMENT) -> DataFrame:
    """Rows and volume of through traffic per month, by what becomes of them in the Traffic Score.

    A row is lost to the first of these: its movement is spelled otherwise
    (``spelling``), its device has no posted limit (``no limit``), it names no
    intersection (``no name``). The rest is ``used``.
    """
    through = counts.where(F.upper(F.trim("movement")) == movement)
    totals = through.groupBy(
        "atd_device_id",
        month_key("read_date").alias("month"),
        (F.col("movement") == movement).alias("exact"),
        F.col("intersection_name").isNotNull().alias("named"),
    ).agg(F.count("*").alias("n_rows"), F.sum("volume").alias("volume"))
    limited = limits.select("atd_device_id", F.lit(True).alias("limited")).distinct()
    fate = (
        F.when(~F.col("exact"), "spelling").when(F.col("limited").isNull(), "no limit").when(~F.col("named"), "no name").otherwise("used")
    )
    return (
        totals.join(limited, "atd_device_id", "left")
        .groupBy("month", fate.alias("fate"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("volume").alias("volume"))
    )


def peak_hours(counts: DataFrame, first_year: int, later_year: int, movement: str = THROUGH_MOVEMENT) -> DataFrame:
    """Each device's busiest hour of the day and its share of the volume, January to October of two years.

    Of equally busy hours the earliest counts. Devices need traffic in both years.
    """
    year, hour = F.year("read_date").alias("year"), F.hour("read_date").alias("hour")
    study = F.year("read_date").isin(first_year, later_year) & (F.month("read_date") <= 10)
    hours = counts.where(study & (F.col("movement") == movement)).groupBy("atd_device_id", year, hour).agg(F.sum("volume").alias("volume"))
    peaks = (
        hours.groupBy("atd_device_id", "year")
        .agg(F.max(F.struct("volume", (-F.col("hour")).alias("earliness"))).alias("peak"), F.sum("volume").alias("total"))
        .where("total > 0")
    )

    def of_year(year: int) -> list:
        here = F.col("year") == year
        return [
            F.max(F.when(here, -F.col("peak.earliness"))).alias(f"peak_{year}"),
            F.max(F.when(here, F.col("peak.volume") / F.col("total"))).alias(f"share_{year}"),
        ]

    both = peaks.groupBy("atd_device_id").agg(*of_year(first_year), *of_year(later_year))
    return both.where(F.col(f"peak_{first_year}").isNotNull() & F.col(f"peak_{later_year}").isNotNull())
