"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbansense.plans.workspace import work_root


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which the driver and all executors see."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def saved(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the shared folder, where a lost executor takes nothing along.

    Spark deletes the files once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_folder(frame.sparkSession)
    return frame.checkpoint()
