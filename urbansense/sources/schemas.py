"""Declared schemas of the source tables.

Every reader applies one of these instead of inferring types, so a scan of CSV,
JSON or Parquet input yields the same column types. Spark treats file columns as
nullable whatever is declared, so every field is nullable here.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRAFFIC_COUNTS = _schema(
    ("record_id", LongType()),
    ("atd_device_id", LongType()),
    ("read_date", TimestampNTZType()),
    ("intersection_name", StringType()),
    ("direction", StringType()),
    ("movement", StringType()),
    ("heavy_vehicle", BooleanType()),
    ("volume", LongType()),
    ("speed_average", DoubleType()),
    ("speed_stddev", DoubleType()),
    ("seconds_in_zone_average", DoubleType()),
    ("seconds_in_zone_stddev", DoubleType()),
    ("bin_duration", IntegerType()),
    ("ingested_at", TimestampNTZType()),
)

DETECTORS = _schema(
    ("detector_id", LongType()),
    ("detector_type", StringType()),
    ("detector_status", StringType()),
    ("detector_direction", StringType()),
    ("detector_movement", StringType()),
    ("location_name", StringType()),
    ("atd_location_id", StringType()),
    ("signal_id", LongType()),
    ("created_date", TimestampNTZType()),
    ("modified_date", TimestampNTZType()),
    ("ip_comm_status", StringType()),
    ("comm_status_datetime_utc", TimestampNTZType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

POSTED_LIMITS = _schema(
    ("atd_device_id", LongType()),
    ("speed_limit", IntegerType()),
    ("limit_source", StringType()),
    ("effective_date", DateType()),
)

INCIDENT_REPORTS = _schema(
    ("traffic_report_id", StringType()),
    ("published_date", TimestampNTZType()),
    ("issue_reported", StringType()),
    ("location", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("address", StringType()),
    ("traffic_report_status", StringType()),
    ("traffic_report_status_date_time", TimestampNTZType()),
)

NODE = _schema(("lat", DoubleType()), ("lon", DoubleType()))

ROAD_WAYS = _schema(
    ("way_id", LongType()),
    ("highway", StringType()),
    ("name", StringType()),
    ("maxspeed", StringType()),
    ("oneway", StringType()),
    ("nodes", ArrayType(NODE, True)),
    ("last_edited", TimestampNTZType()),
)

AIR_QUALITY = _schema(
    ("reading_date", DateType()),
    ("country", StringType()),
    ("city", StringType()),
    ("specie", StringType()),
    ("sample_count", IntegerType()),
    ("min", DoubleType()),
    ("max", DoubleType()),
    ("median", DoubleType()),
    ("variance", DoubleType()),
)

PLACES = _schema(
    ("place_id", LongType()),
    ("name", StringType()),
    ("country", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("rank", IntegerType()),
    ("population", LongType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "traffic_counts": TRAFFIC_COUNTS,
    "detectors": DETECTORS,
    "posted_limits": POSTED_LIMITS,
    "incident_reports": INCIDENT_REPORTS,
    "road_ways": ROAD_WAYS,
    "air_quality": AIR_QUALITY,
    "places": PLACES,
}
