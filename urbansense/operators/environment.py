"""Air-quality and weather series: daily readings to monthly means and changes.

The measured variable travels as a key column, ``env``, so PM2.5, temperature
and any other species are processed in one pass rather than one job each.
City names are used exactly as recorded: case, spaces and accents count, and
different places that share a name share a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbansense.functions.expressions import month_index, month_key

# Variables of the climate study.
STUDY_ENVS = ("pm25", "temperature")
# Dates left out of the monthly means: November and December 2019, inclusive.
EXCLUDED_PERIOD = ("2019-11-01", "2019-12-31")
# The two study periods, inclusive: January to October of 2019 and of 2020.
STUDY_PERIODS = (("2019-01-01", "2019-10-31"), ("2020-01-01", "2020-10-31"))


def _date_between(col: str, lo: str, hi: str):
    return F.col(col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))


def as_readings(air_quality: DataFrame) -> DataFrame:
    """Project raw air-quality rows to ``(reading_date, city, env, median)``.

    Rows without a date or a species carry no reading and are skipped. A
    ``source`` column (the file a row came from) is kept when present.
    """
    extra = ["source"] if "source" in air_quality.columns else []
    return air_quality.where(F.col("reading_date").isNotNull() & F.col("specie").isNotNull()).select(
        "reading_date", "city", F.col("specie").alias("env"), "median", *extra
    )


def select_readings(
    air_quality: DataFrame,
    envs: Sequence[str] = STUDY_ENVS,
    excluded: tuple[str, str] | None = EXCLUDED_PERIOD,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Daily readings of ``envs`` outside the ``excluded`` date range (inclusive).

    Repeated rows and NULL medians stay; ``cities`` optionally restricts to exact
    city texts.
    """
    rows = air_quality.where(F.col("specie").isin(*envs) & F.col("reading_date").isNotNull())
    if excluded is not None:
        rows = rows.where(~_date_between("reading_date", *excluded))
    if cities is not None:
        rows = rows.where(F.col("city").isin(*cities))
    return as_readings(rows)


def study_readings(air_quality: DataFrame, envs: Sequence[str] = STUDY_ENVS) -> DataFrame:
    """Daily readings of ``envs`` inside the two study periods."""
    in_study = None
    for lo, hi in STUDY_PERIODS:
        cond = _date_between("reading_date", lo, hi)
        in_study = cond if in_study is None else (in_study | cond)
    return as_readings(air_quality.where(F.col("specie").isin(*envs) & in_study))


def city_daily_series(air_quality: DataFrame, city: str, envs: Sequence[str] = STUDY_ENVS) -> DataFrame:
    """Every daily row of one city for ``envs``, as recorded: no period filter, no de-duplication."""
    return as_readings(air_quality.where((F.col("city") == F.lit(city)) & F.col("specie").isin(*envs)))


def monthly_means(readings: DataFrame, with_days: bool = False, by_source: bool = False) -> DataFrame:
    """Mean of the daily median per ``(env, city, month)``; ``n_days`` counts known medians.

    With ``by_source`` the mean is taken per input file as well (readings need a
    ``source`` column), so a month spread over two files gives two rows, one per
    file; by default all files of a month merge into one mean.
    """
    aggs = [F.avg("median").alias("avgMedian")]
    if with_days:
        aggs.append(F.count("median").alias("n_days"))
    keys = ["env", "city", month_key("reading_date").alias("month")]
    if by_source:
        keys.append("source")
    return readings.groupBy(*keys).agg(*aggs)


def lagged_change(monthly: DataFrame, lag_months: int, months: Sequence[str] | None = None) -> DataFrame:
    """``diff`` = a month's ``avgMedian`` minus that of the month exactly ``lag_months`` earlier.

    Only months whose partner month has a value get a row, so gaps never pair
    months further apart. The lookup is a range window over a month index,
    partitioned by series, instead of a self-join.
    """
    rows = monthly.where(F.col("avgMedian").isNotNull())
    if months is not None:
        rows = rows.where(F.col("month").isin(*months))
    rows = rows.withColumn("_idx", month_index("month"))
    w = Window.partitionBy("env", "city").orderBy("_idx").rangeBetween(-lag_months, -lag_months)
    return (
        rows.withColumn("_prev", F.first("avgMedian").over(w))
        .where(F.col("_prev").isNotNull())
        .select("env", "city", "month", (F.col("avgMedian") - F.col("_prev")).alias("diff"))
    )


def average_change(changes: DataFrame) -> DataFrame:
    """Mean monthly ``diff`` per ``(env, city)`` and the number of months behind it."""
    return changes.groupBy("env", "city").agg(F.avg("diff").alias("diff"), F.count("diff").alias("n_months"))
