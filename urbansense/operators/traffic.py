"""Traffic Score operators: from binned detector counts to monthly scores.

The Traffic Score of a group of bins is volume-weighted speed divided by
volume-weighted speed limit: 1 means traffic moved at the limit, lower means
slower. Each step keeps additive sums and divides last, so every stage can be
recomputed from the previous one and partial aggregation before each shuffle
stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbansense.functions.expressions import month_key, product_if_both, ratio

# Turning movement kept by the study: through traffic only, matched exactly.
THROUGH_MOVEMENT = "THRU"

COUNT_KEYS = ("atd_device_id", "read_date", "intersection_name", "direction")
INTERVAL_KEYS = ("atd_device_id", "read_date", "intersection_name")
INTERSECTION_DAY_KEYS = ("atd_device_id", "day", "intersection_name")


def clean_counts(counts: DataFrame, movement: str = THROUGH_MOVEMENT, by: Sequence[str] = ()) -> DataFrame:
    """Keep one movement and merge vehicle classes per device, bin, name and direction.

    ``sum_volume`` sums the volumes; ``sum_speed`` sums ``volume * speed_average``
    over rows where both are known, so a row with a volume but no speed adds to
    the volume only. ``overall_average_speed = sum_speed / sum_volume``. Re-sent
    copies of a record count each time, as delivered. NULL keys form groups of
    their own. ``by`` names further key columns.
    """
    return (
        counts.where(F.col("movement") == F.lit(movement))
        .groupBy(*by, *COUNT_KEYS)
        .agg(
            F.sum("volume").alias("sum_volume"),
            F.sum(product_if_both("volume", "speed_average")).alias("sum_speed"),
        )
        .withColumn("overall_average_speed", ratio("sum_speed", "sum_volume"))
    )


def enrich_with_detectors(clean: DataFrame, detectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add detector status and position to cleaned count rows (inner join on the device).

    Count rows of devices missing from the inventory are dropped; detector ids
    are unique, so no row is repeated. ``by`` names further columns to keep.
    """
    det = detectors.select(
        F.col("detector_id"), F.col("detector_status"), F.col("latitude"), F.col("longitude")
    )
    return clean.join(det, clean["atd_device_id"] == det["detector_id"], "inner").select(
        *by,
        *COUNT_KEYS,
        "sum_volume",
        "overall_average_speed",
        "detector_status",
        "latitude",
        "longitude",
    )


def combine_intervals(clean: DataFrame) -> DataFrame:
    """Merge the directions of each device's bin into one volume and weighted speed."""
    return (
        clean.groupBy(*INTERVAL_KEYS)
        .agg(F.sum("sum_volume").alias("total_volume"), F.sum("sum_speed").alias("total_speeds"))
        .withColumn("weighted_avg_speed", ratio("total_speeds", "total_volume"))
    )


def interval_totals(counts: DataFrame, movement: str = THROUGH_MOVEMENT) -> DataFrame:
    """The rows of ``combine_intervals(clean_counts(counts))`` in one aggregation.

    Summing the per-direction sums over directions is summing the raw rows of
    the bin, NULLs included (a sum is NULL only when every input is NULL), so
    the intermediate per-direction table and its shuffle can be skipped when it
    is not wanted on its own.
    """
    return (
        counts.where(F.col("movement") == F.lit(movement))
        .groupBy(*INTERVAL_KEYS)
        .agg(
            F.sum("volume").alias("total_volume"),
            F.sum(product_if_both("volume", "speed_average")).alias("total_speeds"),
        )
        .withColumn("weighted_avg_speed", ratio("total_speeds", "total_volume"))
    )


def monthly_volume_from_counts(
    counts: DataFrame, limits: DataFrame, movement: str = THROUGH_MOVEMENT
) -> DataFrame:
    """The rows of ``monthly_volume`` over limit-joined intervals, from raw counts.

    Volumes are first summed per device and month (partial sums before the
    shuffle, so only one row per device, month and task moves), then each
    device's sum counts once per matching limit row.
    """
    per_device = (
        counts.where(F.col("movement") == F.lit(movement))
        .groupBy("atd_device_id", month_key("read_date").alias("month"))
        .agg(F.sum("volume").alias("_volume"))
    )
    lim = limits.select("atd_device_id")
    return (
        per_device.join(lim, "atd_device_id", "inner")
        .groupBy("month")
        .agg(F.sum("_volume").alias("total_volume_for_month"))
    )


def attach_speed_limits(intervals: DataFrame, limits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``speed_limit`` by device (inner join).

    Devices without a limit row disappear; a device listed twice gives two rows
    per bin, and a NULL limit is kept. The limits side is a small dimension that
    Spark broadcasts when its measured size allows. ``by`` names further
    columns to keep.
    """
    lim = limits.select("atd_device_id", "speed_limit")
    return intervals.join(lim, "atd_device_id", "inner").select(
        *by, *INTERVAL_KEYS, "total_volume", "total_speeds", "weighted_avg_speed", "speed_limit"
    )


def limit_validity(limits: DataFrame) -> DataFrame:
    """Registry limits as validity ranges: ``[valid_from, valid_to)`` per device.

    Each distinct (device, effective date, limit) holds from its effective
    date until the device's next effective date. The earliest row of a device
    also covers the time before it, since the registry records no older limit.
    The window runs over the limits table only, which has a few rows per device.
    """
    distinct = limits.select("atd_device_id", "effective_date", "speed_limit").distinct()
    w = Window.partitionBy("atd_device_id").orderBy("effective_date")
    first = F.min("effective_date").over(Window.partitionBy("atd_device_id"))
    return distinct.select(
        "atd_device_id",
        "speed_limit",
        F.when(F.col("effective_date") == first, F.lit(None).cast("date")).otherwise(F.col("effective_date")).alias("valid_from"),
        F.lead("effective_date").over(w).alias("valid_to"),
    )


def attach_effective_limits(intervals: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the ``speed_limit`` in force on each bin's day (an as-of join on the registry).

    An equi-join on the device with a range condition on the day, so each bin
    meets only its device's few registry rows and keeps exactly one.
    """
    v = limit_validity(limits).withColumnRenamed("atd_device_id", "_device")
    day = F.to_date(F.col("read_date"))
    cond = (
        (F.col("atd_device_id") == F.col("_device"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= day))
        & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    )
    return intervals.join(v, cond, "inner").select(
        *INTERVAL_KEYS, "total_volume", "total_speeds", "weighted_avg_speed", "speed_limit"
    )


def intersection_day_score(limited: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Traffic Score per device, calendar day and intersection.

    ``traffic_score = sum(weighted_avg_speed * total_volume) / sum(speed_limit * total_volume)``,
    each sum over rows where both factors are known; not capped at 1.
    ``vol_per_xn_day`` is the day's volume. Rows without an intersection name are
    dropped. Here and below, ``by`` names columns whose values are scored apart.
    """
    return (
        limited.where(F.col("intersection_name").isNotNull())
        .withColumn("day", F.to_date("read_date"))
        .groupBy(*by, *INTERSECTION_DAY_KEYS)
        .agg(
            F.sum(product_if_both("weighted_avg_speed", "total_volume")).alias("_speed_volume"),
            F.sum(product_if_both("speed_limit", "total_volume")).alias("_limit_volume"),
            F.sum("total_volume").alias("vol_per_xn_day"),
        )
        .select(
            *by,
            *INTERSECTION_DAY_KEYS,
            ratio("_speed_volume", "_limit_volume").alias("traffic_score"),
            "vol_per_xn_day",
        )
    )


def volume_weighted_score(scores: DataFrame, keys: list[str] | tuple[str, ...], out: str) -> DataFrame:
    """Mean of ``traffic_score`` weighted by ``vol_per_xn_day`` per group of ``keys``.

    Rows with a volume but no score still count in the denominator.
    """
    return (
        scores.groupBy(*keys)
        .agg(
            F.sum(product_if_both("traffic_score", "vol_per_xn_day")).alias("_num"),
            F.sum("vol_per_xn_day").alias("_den"),
        )
        .select(*keys, ratio("_num", "_den").alias(out))
    )


def daily_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """City-wide Traffic Score per day: intersection scores weighted by their daily volume."""
    return volume_weighted_score(scores, [*by, "day"], "weighted_TS")


def monthly_score(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Traffic Score per calendar month: the plain mean of the month's daily scores."""
    return (
        daily.groupBy(*by, F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.avg("weighted_TS").alias("traffic_score"))
    )


def monthly_volume(limited: DataFrame) -> DataFrame:
    """Counted volume per ``yyyy-MM`` month of the limit-joined interval rows."""
    return limited.groupBy(month_key("read_date").alias("month")).agg(
        F.sum("total_volume").alias("total_volume_for_month")
    )


def intersection_score_map(scores: DataFrame, detectors: DataFrame) -> DataFrame:
    """Whole-period Traffic Score per device and intersection, with position and status.

    The day scores are weighted by their daily volume; ``n_days`` counts the
    days. Devices missing from the inventory are dropped.
    """
    per_xn = scores.groupBy("atd_device_id", "intersection_name").agg(
        F.sum(product_if_both("traffic_score", "vol_per_xn_day")).alias("_num"),
        F.sum("vol_per_xn_day").alias("total_volume"),
        F.count(F.lit(1)).alias("n_days"),
    )
    det = detectors.select("detector_id", "latitude", "longitude", "detector_status")
    return per_xn.join(det, per_xn["atd_device_id"] == det["detector_id"], "inner").select(
        "atd_device_id",
        "intersection_name",
        ratio("_num", "total_volume").alias("traffic_score"),
        "total_volume",
        "n_days",
        "latitude",
        "longitude",
        "detector_status",
    )


def monthly_intersection_score(scores: DataFrame) -> DataFrame:
    """Volume-weighted Traffic Score per device, intersection and ``yyyy-MM`` month."""
    with_month = scores.withColumn("month", month_key("day"))
    return volume_weighted_score(with_month, ["atd_device_id", "intersection_name", "month"], "traffic_score")


# Arrival-lag bands of a count row, in days after the start of its bin.
ARRIVAL_BANDS_DAYS = (1, 7, 30)


def arrival_lag(counts: DataFrame, movement: str = THROUGH_MOVEMENT) -> DataFrame:
    """How late count rows arrive, per ``yyyy-MM`` month of their bin.

    ``lag`` is ``ingested_at − read_date``. Per month: ``n_rows``, the rows
    arriving within 1, 7 and 30 days (cumulative), ``n_later`` beyond 30 days,
    and ``max_lag_days``. A month can be closed once late rows stop arriving;
    until then the month-partitioned cleaning must rerun it.
    """
    lag_us = F.timestamp_diff("MICROSECOND", F.col("read_date"), F.col("ingested_at"))
    lag_days = lag_us / F.lit(86_400_000_000.0)
    rows = counts.where(F.col("movement") == F.lit(movement)).select(month_key("read_date").alias("month"), lag_days.alias("_lag"))
    d1, d7, d30 = ARRIVAL_BANDS_DAYS
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_lag") <= d1).alias("n_within_1d"),
        F.count_if(F.col("_lag") <= d7).alias("n_within_7d"),
        F.count_if(F.col("_lag") <= d30).alias("n_within_30d"),
        F.count_if(F.col("_lag") > d30).alias("n_later"),
        F.max("_lag").alias("max_lag_days"),
    )


def heavy_vehicle_share(counts: DataFrame, movement: str = THROUGH_MOVEMENT) -> DataFrame:
    """Share of heavy vehicles in counted through volume per device, intersection and month.

    The cleaning merges vehicle classes; this keeps them apart. ``share`` is
    heavy volume over all volume, NULL when the month counted no vehicles.
    """
    rows = counts.where(F.col("movement") == F.lit(movement))
    heavy = F.when(F.col("heavy_vehicle"), F.col("volume")).otherwise(F.lit(0).cast("bigint"))
    return (
        rows.groupBy("atd_device_id", "intersection_name", month_key("read_date").alias("month"))
        .agg(F.sum(F.when(F.col("volume").isNotNull(), heavy)).alias("heavy_volume"), F.sum("volume").alias("total_volume"))
        .withColumn("share", ratio("heavy_volume", "total_volume"))
    )


# Days after the end of a month at which its score is looked at.
REVISION_DAYS = (1, 7, 30)


def score_revisions(counts: DataFrame, limits: DataFrame, days: Sequence[int] = REVISION_DAYS, movement: str = THROUGH_MOVEMENT) -> DataFrame:
    """Monthly Traffic Score as it stood some days after each month's end, and as it stands now.

    ``score_day_<n>`` is the score from only those rows that had arrived by ``n`` days after
    the month of their bin was over, ``final_score`` that from all rows. The counts are read and
    grouped once: each bin keeps sums for every date side by side, which are then scored apart.
    """
    over = F.add_months(F.trunc("read_date", "month"), 1)
    known = {f"score_day_{n}": F.col("ingested_at") < F.date_add(over, n).cast("timestamp_ntz") for n in days}
    known["final_score"] = F.lit(True)
    speed = product_if_both("volume", "speed_average")
    sums = [F.struct(F.sum(F.when(c, F.col("volume"))).alias("total_volume"), F.sum(F.when(c, speed)).alias("total_speeds")).alias(name) for name, c in known.items()]
    bins = counts.where(F.col("movement") == F.lit(movement)).groupBy(*INTERVAL_KEYS).agg(*sums)
    # A bin of which nothing had arrived would add only NULLs to the sums below.
    revision = F.explode(F.array(*(F.struct(F.lit(name).alias("revision"), f"{name}.total_volume", f"{name}.total_speeds") for name in known))).alias("r")
    apart = bins.select(*INTERVAL_KEYS, revision).select("r.revision", *INTERVAL_KEYS, "r.total_volume", "r.total_speeds")
    apart = apart.where((F.col("revision") == "final_score") | F.col("total_volume").isNotNull())
    apart = apart.withColumn("weighted_avg_speed", ratio("total_speeds", "total_volume"))
    by = ["revision"]
    monthly = monthly_score(daily_score(intersection_day_score(attach_speed_limits(apart, limits, by), by), by), by)
    return monthly.groupBy("year", "month").agg(*(F.max(F.when(F.col("revision") == name, F.col("traffic_score"))).alias(name) for name in known))
