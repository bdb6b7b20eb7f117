"""Comparisons of like with like: the same hours of two years, and the same hour of other weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbansense.functions.expressions import product_if_both, ratio
from urbansense.operators.traffic import THROUGH_MOVEMENT

# Weeks before and after an incident whose same hour tells the usual speed.
USUAL_WEEKS = 8


def device_bins(counts: DataFrame, movement: str = THROUGH_MOVEMENT) -> DataFrame:
    """``(atd_device_id, read_date, volume, speeds)``: through volume and volume-weighted speed sum of each bin."""
    through = counts.where(F.col("movement") == F.lit(movement))
    speeds = F.sum(product_if_both("volume", "speed_average")).alias("speeds")
    return through.groupBy("atd_device_id", "read_date").agg(F.sum("volume").alias("volume"), speeds)


def matched_traffic_change(counts: DataFrame, first: int, later: int) -> DataFrame:
    """Volume and speed of each device and month in two years, over the weekdays and hours that it counted in both.

    A detector that was out for part of a year would otherwise seem to have lost traffic. Each
    weekday and hour of a month, from January to October, weighs the same; speeds are means over those with a
    speed in both years.
    """
    bins = device_bins(counts).where(F.col("volume").isNotNull() & (F.month("read_date") <= 10))
    slot = [F.month("read_date").alias("month"), F.dayofweek("read_date").alias("_weekday"), F.hour("read_date").alias("_hour")]

    def of(year: int, column: str) -> Column:
        return F.when(F.year("read_date") == year, F.col(column))

    means = [F.avg(of(year, "volume")).alias(f"volume_{year}") for year in (first, later)]
    speeds = [ratio(F.sum(of(year, "speeds")), F.sum(of(year, "volume"))).alias(f"_speed_{year}") for year in (first, later)]
    slots = bins.groupBy("atd_device_id", *slot).agg(*means, *speeds).where(F.col(f"volume_{first}").isNotNull() & F.col(f"volume_{later}").isNotNull())
    both = F.col(f"_speed_{first}").isNotNull() & F.col(f"_speed_{later}").isNotNull()
    return slots.groupBy("atd_device_id", "month").agg(
        F.count(F.lit(1)).alias("n_slots"),
        *(F.avg(f"volume_{year}").alias(f"volume_{year}") for year in (first, later)),
        *(F.avg(F.when(both, F.col(f"_speed_{year}"))).alias(f"speed_{year}") for year in (first, later)),
    )


def incident_slowdown(near: DataFrame, counts: DataFrame, weeks: int = USUAL_WEEKS) -> DataFrame:
    """Speed in the hour after each incident against the usual speed at that detector, weekday and time.

    ``near`` has a row for each incident and detector near it, with ``published_date`` and
    ``severity_level``. The usual speed comes from the same hour of up to ``weeks`` weeks before and after. Each
    of these hours meets only the bins of its detector in the two clock hours that it touches.
    """
    keys = ["traffic_report_id", "atd_device_id", "severity_level"]
    hours = near.select(*keys, "published_date", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks))).alias("_week"))
    hours = hours.withColumn("_start", F.expr("timestampadd(WEEK, _week, published_date)"))
    hours = hours.withColumn("_end", F.expr("timestampadd(HOUR, 1, _start)"))
    touched = F.array_distinct(F.array(F.date_trunc("hour", "_start"), F.date_trunc("hour", "_end")))
    hours = hours.withColumn("_clock", F.explode(touched)).withColumnRenamed("atd_device_id", "_device")
    bins = device_bins(counts).withColumn("_at", F.date_trunc("hour", "read_date"))
    inside = (F.col("read_date") >= F.col("_start")) & (F.col("read_date") < F.col("_end"))
    found = hours.join(bins, (F.col("_device") == F.col("atd_device_id")) & (F.col("_clock") == F.col("_at")) & inside, "left")

    def speed(which: Column) -> Column:
        return ratio(F.sum(F.when(which, F.col("speeds"))), F.sum(F.when(which, F.col("volume"))))

    speeds = found.groupBy("traffic_report_id", F.col("_device").alias("atd_device_id"), "severity_level").agg(
        speed(F.col("_week") == 0).alias("speed_after"), speed(F.col("_week") != 0).alias("usual_speed")
    )
    return speeds.withColumn("speed_ratio", ratio("speed_after", "usual_speed"))
