"""Readers for the source tables.

A source table lives at ``<folder>/<name>.parquet`` (one file or a folder of part
files). CSV and JSON exports of the same tables can be read with the same
declared schemas; CSV columns are matched by header name, or by position for the
headerless-index exports some tools write.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from urbansense.sources.schemas import SOURCE_SCHEMAS


# A quote inside a quoted value is written twice, as spreadsheets and other tools do.
CSV_QUOTES = {"quote": '"', "escape": '"'}
# A value that is not there is NULL, a quoted one without characters is empty text.
CSV_TEXT = {**CSV_QUOTES, "nullValue": "\0"}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of source table ``name`` inside ``folder`` (``<name>.parquet``, ``.csv`` or ``.json``)."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def _typed(column, dtype, timestamp_format: str | None):
    """Cast text to ``dtype``; malformed text becomes NULL.

    Timestamps in ISO form (``T`` or space separator) cast directly; other
    layouts are parsed with ``timestamp_format`` as wall-clock time.
    """
    if timestamp_format and isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.try_to_timestamp(column, F.lit(timestamp_format)).cast(dtype)
    if timestamp_format and isinstance(dtype, DateType):
        return F.try_to_timestamp(column, F.lit(timestamp_format)).cast(dtype)
    return column.try_cast(dtype)


def read_table(
    spark: SparkSession,
    path: str | Iterable[str],
    schema: StructType,
    fmt: str = "parquet",
    positional: bool = False,
    with_source: bool = False,
    timestamp_format: str | None = None,
    missing_as_null: bool = False,
    **options: str,
) -> DataFrame:
    """Scan one table, or many files as one table, with a declared schema.

    ``fmt`` is ``parquet``, ``csv`` or ``json``. For CSV with a header, columns
    are taken by header name and cast with ``try_cast``, so a malformed number
    becomes NULL instead of failing the job, and extra columns (such as a row
    index an export tool added) are ignored. A column that the files lack is an
    error unless ``missing_as_null`` is set, and so are files whose headers differ,
    also in the order of their columns. With ``positional=True`` the
    schema is applied by column position and the header names are ignored. A
    UTF-8 byte order mark, CRLF line ends, quoted commas and doubled quotes are
    handled by the CSV reader; text with line breaks needs ``multiLine="true"``. ``with_source`` adds ``source``, the file each row came from.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "parquet":
        df = spark.read.schema(schema).options(**options).parquet(*paths)
    elif fmt == "json":
        df = spark.read.schema(schema).options(**options).json(paths)
    elif fmt == "csv":
        reader = spark.read.option("header", "true").option("mode", "PERMISSIVE").options(**CSV_TEXT).options(**options)
        if positional:
            text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
            raw = reader.schema(text).option("enforceSchema", "true").csv(paths)
        else:
            # The first file's header names the columns; without enforcement every other one is checked against it.
            header = StructType([StructField(name, StringType(), True) for name in reader.csv(paths[0]).columns])
            raw = reader.schema(header).option("enforceSchema", "false").csv(paths)
        present = set(raw.columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing and not missing_as_null:
            raise ValueError(f"{paths[0]} has no column {', '.join(missing)}")
        df = raw.select(
            *[
                (
                    _typed(F.col(f"`{f.name}`"), f.dataType, timestamp_format)
                    if f.name in present
                    else F.lit(None).cast(f.dataType)
                ).alias(f.name)
                for f in schema.fields
            ],
            *([F.col("_metadata.file_path").alias("source")] if with_source else []),
        )
        return df
    else:
        raise ValueError(f"unsupported format: {fmt}")
    if with_source:
        df = df.withColumn("source", F.col("_metadata.file_path"))
    return df


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read source table ``name`` from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name, fmt), SOURCE_SCHEMAS[name], fmt=fmt, **options)


# Fields of a raw air-quality export line that the climate study reads: date, city, species and
# daily median, at these positions.
AIR_QUALITY_FIELDS = {"reading_date": 0, "city": 2, "specie": 3, "median": 7}


def read_air_quality_export(spark: SparkSession, paths: str | Iterable[str], with_source: bool = False) -> DataFrame:
    """Daily readings from the air-quality CSV exports: one line per day, city and species.

    The files start with a few comment lines (``#``) and a header; fields are
    taken by position (date, country, city, species, count, min, max, median,
    variance). Quoted commas and doubled quotes are honoured. Short lines, the header and lines
    whose date or median does not parse give no reading or a NULL median.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    width = max(AIR_QUALITY_FIELDS.values()) + 1
    text = StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])
    raw = (
        spark.read.schema(text)
        .option("header", "false")
        .option("comment", "#")
        .option("mode", "PERMISSIVE")
        .options(**CSV_TEXT)
        .csv(paths)
    )
    cols = {name: F.trim(F.col(f"_c{i}")) for name, i in AIR_QUALITY_FIELDS.items()}
    rows = raw.select(
        cols["reading_date"].try_cast("date").alias("reading_date"),
        # City text counts as stored, outer spaces included.
        F.col(f"_c{AIR_QUALITY_FIELDS['city']}").alias("city"),
        cols["specie"].alias("specie"),
        cols["median"].try_cast("double").alias("median"),
        *([F.col("_metadata.file_path").alias("source")] if with_source else []),
    )
    return rows.where(F.col("reading_date").isNotNull() & F.col("specie").isNotNull())


def read_detector_points(spark: SparkSession, path: str) -> DataFrame:
    """Detector ids and positions from a detector CSV: id first, latitude and longitude last.

    Only the header line is skipped; other columns in between are ignored.
    """
    raw = spark.read.option("header", "true").option("mode", "PERMISSIVE").options(**CSV_TEXT).csv(path)
    cols = raw.columns
    return raw.select(
        F.col(f"`{cols[0]}`").try_cast("bigint").alias("detector_id"),
        F.col(f"`{cols[-2]}`").try_cast("double").alias("latitude"),
        F.col(f"`{cols[-1]}`").try_cast("double").alias("longitude"),
    )


def read_roads(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Road polylines (``way_id``, tags and ``nodes`` in path order) from Parquet or JSON lines."""
    return read_table(spark, path, SOURCE_SCHEMAS["road_ways"], fmt=fmt)
