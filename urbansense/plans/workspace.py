"""Where jobs keep the tables and stream checkpoints they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor sees the same files and a lost executor loses nothing. A session
that runs in one process may do without the setting: its folder is then one
below the warehouse folder.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from urbansense.sources.readers import CSV_TEXT
from urbansense.sources.writers import write_table

_CHECKPOINT_CONF = "spark.checkpoint.dir"
# Bumped whenever the layout of stored tables or stream state changes, so a new
# version never resumes from state it cannot read.
LAYOUT_VERSION = 4


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, from ``spark.checkpoint.dir``.

    Without that setting, the folder given to ``setCheckpointDir`` is used. With
    neither, a local session gets a folder below the warehouse, which also becomes
    its checkpoint folder; on a cluster this is an error, because executors
    would write to folders that others cannot see.
    """
    context = spark.sparkContext
    root = context.getConf().get(_CHECKPOINT_CONF, None)
    if not root and context.getCheckpointDir():
        # Spark puts a folder of its own, new for each session, below the given one.
        root = context.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root and not re.match(r"local(\[|$)", context.master):
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_urbansense_checkpoints"
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source_folder: str) -> str:
    """Output folder of ``job`` run over the tables in ``source_folder``.

    Runs over the same inputs share a folder, so a rerun replaces its tables
    and a restarted stream resumes from its checkpoint.
    """
    src = source_folder.rstrip("/")
    if "://" not in src:
        src = os.path.abspath(src)
    digest = hashlib.sha1(src.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/urbansense/v{LAYOUT_VERSION}/{job}/{digest}"


def materialize(df: DataFrame, path: str, fmt: str = "parquet", **write_options) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table.

    Replacing a table ends the use of frames read from it before, such as an
    earlier call's result. The table at ``path`` is replaced unless ``replace=False`` is passed, in
    which case an existing table makes the write fail.

    Reading the written table back cuts the lineage, so a later stage or a
    retried task starts from stored rows rather than recomputing the plan.
    ``fmt`` is ``parquet`` or ``csv`` (with a header).
    """
    write_table(df, path, fmt=fmt, **write_options)
    reader = df.sparkSession.read.schema(df.schema)
    stored = reader.option("header", "true").option("multiLine", "true").options(**CSV_TEXT).csv(path) if fmt == "csv" else reader.parquet(path)
    return stored.select(*df.columns)
