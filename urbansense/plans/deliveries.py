"""Import monthly deliveries of raw counts into the clean and the detector-enriched table.

A delivery is a folder ``month=yyyy-MM`` with one or more comma-separated files that have a
header. Each month is replaced as a whole in both tables, so it can be delivered and
imported again at any time, and every import gives an account of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from urbansense.operators.traffic import THROUGH_MOVEMENT, clean_counts, enrich_with_detectors
from urbansense.plans.reload import PARTITION, read_clean_table, replace_months
from urbansense.sources.readers import read_table
from urbansense.sources.schemas import TRAFFIC_COUNTS
from urbansense.sources.writers import child_values


def read_deliveries(spark: SparkSession, folder: str, months: list[str]) -> DataFrame:
    """Count rows of the delivered ``months``, with the month that each was delivered for.

    Text may hold line breaks, so one task reads a whole file; deliver a large month in many files.
    """
    paths = [f"{folder}/{PARTITION}={month}" for month in months]
    schema = StructType([*TRAFFIC_COUNTS.fields, StructField(PARTITION, StringType())])
    return read_table(spark, paths, schema, fmt="csv", multiLine="true", basePath=folder)


def import_counts(spark: SparkSession, deliveries: str, detectors: DataFrame, out: str, month: str | None = None) -> DataFrame:
    """Import ``month`` (``yyyy-MM``), or every delivered month, and account for its rows.

    Replaces the imported months, and no others, in the tables ``clean`` and ``enriched`` below ``out``; a month
    whose delivery has no through traffic left ends up empty. Returns for each month the rows
    read, those of through traffic, the rows in both tables and the volume in the clean one.
    """
    deliveries, out = deliveries.rstrip("/"), out.rstrip("/")
    delivered = child_values(spark, deliveries, PARTITION)
    months = delivered if month is None else [month]
    if not months or not set(months) <= set(delivered):
        raise ValueError(f"{deliveries} has no delivery of {month or 'any month'}")
    rows = read_deliveries(spark, deliveries, months)

    # A bin belongs to the month that it was delivered for.
    clean_rows = clean_counts(rows, by=[PARTITION])
    replace_months(clean_rows, f"{out}/clean", months)
    clean = _months_of(spark, f"{out}/clean", clean_rows, months)
    enriched_rows = enrich_with_detectors(clean, detectors, by=[PARTITION])
    replace_months(enriched_rows, f"{out}/enriched", months)
    enriched = _months_of(spark, f"{out}/enriched", enriched_rows, months)

    accounts = [
        rows.groupBy(PARTITION).agg(F.count("*").alias("n_read"), F.count_if(F.col("movement") == F.lit(THROUGH_MOVEMENT)).alias("n_through")),
        clean.groupBy(PARTITION).agg(F.count("*").alias("n_clean"), F.sum("sum_volume").alias("through_volume")),
        enriched.groupBy(PARTITION).agg(F.count("*").alias("n_enriched")),
    ]
    account = spark.createDataFrame([(m,) for m in months], f"{PARTITION} string")
    for part in accounts:
        account = account.join(part, PARTITION, "left")
    counted = ["n_read", "n_through", "n_clean", "n_enriched"]
    return account.na.fill(0, counted).select(PARTITION, *counted, "through_volume")


def _months_of(spark: SparkSession, table: str, like: DataFrame, months: list[str]) -> DataFrame:
    return read_clean_table(spark, table, like.drop(PARTITION).schema).where(F.col(PARTITION).isin(*months))
