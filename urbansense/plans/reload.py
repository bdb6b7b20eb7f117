"""Month-by-month cleaning into a month-partitioned table.

Counts for a month keep arriving long after it ends, so the clean table is kept
one folder per month and a month is rebuilt on its own: the job cleans the
counts whose bin falls in the month and replaces that month's folder, leaving
the others untouched. New files are staged until the job commits, so a run
that stops midway leaves the previous content of the month in place, and a
rerun simply replaces it again; months can be processed in any order and any
number of times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from urbansense.functions.expressions import month_key
from urbansense.operators.traffic import clean_counts
from urbansense.plans.workspace import job_folder
from urbansense.sources.readers import read_source
from urbansense.sources.writers import child_names, child_values, write_table

PARTITION = "month"
# Spark's name for the folder of rows whose month is NULL.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.strptime(month, "%Y-%m")
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, end


def counts_in_months(counts: DataFrame, months: Sequence[str]) -> DataFrame:
    """Count rows whose ``read_date`` lies in one of ``months`` (``yyyy-MM``).

    Written as timestamp ranges, so the predicate reaches the Parquet scan.
    """
    cond = None
    for m in months:
        start, end = _month_bounds(m)
        lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        c = (F.col("read_date") >= lo) & (F.col("read_date") < hi)
        cond = c if cond is None else (cond | c)
    return counts.where(cond)


def reload_months(counts: DataFrame, table: str, months: Sequence[str] | None = None) -> None:
    """Clean ``months`` of ``counts`` into ``table``, replacing whatever it holds of them and nothing else.

    None stands for all months, also those that only ``table`` has. A month
    without rows left ends up empty.
    """
    rows = counts if months is None else counts_in_months(counts, months)
    replace_months(clean_counts(rows).withColumn(PARTITION, month_key("read_date")), table, months)


def replace_months(rows: DataFrame, table: str, months: Sequence[str] | None) -> None:
    """Replace ``months`` of the month-partitioned ``table`` by ``rows``, also those that ``rows`` has nothing of.

    None stands for all months, also those that only ``table`` has. Rows without a month are not kept.
    """
    spark = rows.sparkSession
    before = _month_files(spark, table, months)
    write_table(rows, table, partition_by=[PARTITION], replace_partitions_only=True)
    # The write replaces only months that it has rows for, and always by files of new names.
    for month, files in _month_files(spark, table, months).items():
        if files == before.get(month) or month == NO_MONTH:
            write_table(rows.drop(PARTITION).limit(0), f"{table}/{PARTITION}={month}")


def _month_files(spark: SparkSession, table: str, months: Sequence[str] | None) -> dict[str, set[str]]:
    stored = [month for month in stored_months(spark, table) if months is None or month in months]
    return {month: child_names(spark, f"{table}/{PARTITION}={month}") for month in stored}


def months_in(counts: DataFrame) -> list[str]:
    """The ``yyyy-MM`` months of ``read_date`` present in ``counts`` (one small aggregate)."""
    rows = counts.select(month_key("read_date").alias("m")).where(F.col("m").isNotNull()).distinct().collect()
    return sorted(r["m"] for r in rows)


def stored_months(spark: SparkSession, table: str) -> list[str]:
    """Months whose folder exists in the month-partitioned ``table``."""
    return child_values(spark, table, PARTITION)


def reload_missing_months(counts: DataFrame, table: str) -> list[str]:
    """Clean only the months of ``counts`` that ``table`` does not hold yet; returns them.

    After a run over many months stops midway, this finishes the rest without
    redoing the months already stored.
    """
    missing = sorted(set(months_in(counts)) - set(stored_months(counts.sparkSession, table)))
    if missing:
        reload_months(counts, table, missing)
    return missing


def read_clean_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """A month-partitioned table, with the month as text."""
    full = StructType(list(schema.fields) + [StructField(PARTITION, StringType(), True)])
    return spark.read.schema(full).parquet(table)


def monthly_count_reload(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Rebuild ``month`` (``yyyy-MM``), or every month, of the month-partitioned clean table and return the table's rows."""
    counts = read_source(spark, folder, "traffic_counts")
    table = f"{job_folder(spark, 'monthly_count_reload', folder)}/clean_by_month"
    reload_months(counts, table, None if month is None else [month])
    schema = clean_counts(counts).schema
    return read_clean_table(spark, table, schema).drop(PARTITION)
