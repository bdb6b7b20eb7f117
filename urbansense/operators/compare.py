"""Before-and-during comparisons of monthly results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The study compares each month of the later year with the same month of the base year.
BASE_YEAR = 2019
LATER_YEAR = 2020


def year_over_year(
    df: DataFrame,
    year: str,
    month: str,
    value: str,
    prefix: str,
    base_year: int = BASE_YEAR,
    later_year: int = LATER_YEAR,
) -> DataFrame:
    """One row per month number that has a non-NULL ``value`` in both years.

    ``df`` holds at most one row per (year, month). Output columns: ``month``,
    ``<prefix>_<base_year>``, ``<prefix>_<later_year>`` and ``change`` (later
    minus base). One grouped aggregation, no self-join.
    """
    base_col, later_col = f"{prefix}_{base_year}", f"{prefix}_{later_year}"
    y, v = F.col(year), F.col(value)
    return (
        df.where(y.isin(base_year, later_year) & v.isNotNull())
        .groupBy(F.col(month).cast("int").alias("month"))
        .agg(F.max(F.when(y == base_year, v)).alias(base_col), F.max(F.when(y == later_year, v)).alias(later_col))
        .where(F.col(base_col).isNotNull() & F.col(later_col).isNotNull())
        .withColumn("change", F.col(later_col) - F.col(base_col))
    )
