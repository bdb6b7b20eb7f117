"""A Spark session configured for the studies on a cluster.

The settings favour adaptive execution: shuffle partitions are sized from
measured bytes, skewed join partitions are split (a single busy detector can
hold a large share of the counts), and small dimension tables are broadcast
once their measured size allows it. Scan splits stay at 128 MB so a task's
input fits comfortably in executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_conf(**overrides: str) -> dict[str, str]:
    """:data:`CLUSTER_DEFAULTS` with ``overrides`` applied.

    Keys are Spark keys with dots written as double underscores, for example
    ``spark__sql__shuffle__partitions="4000"``.
    """
    conf = dict(CLUSTER_DEFAULTS)
    conf.update({k.replace("__", "."): str(v) for k, v in overrides.items()})
    return conf


def cluster_session(app_name: str = "urbansense", **overrides: str) -> SparkSession:
    """Get or create a session with :func:`cluster_conf` settings.

    Settings already given by the cluster (such as ``spark.checkpoint.dir``)
    are left alone.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in cluster_conf(**overrides).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
