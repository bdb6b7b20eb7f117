"""Writers for result tables.

Every write replaces an earlier run's output. Small reports (one row per day or
month) can be written as one ordered file; large tables keep many part files and
may be partitioned by a column such as month or year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from urbansense.sources.readers import CSV_QUOTES


def write_table(
    df: DataFrame,
    path: str,
    *,
    order_by: Sequence[str] = (),
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    sort_files_by: Sequence[str] = (),
    fmt: str = "parquet",
    replace_partitions_only: bool = False,
    replace: bool = True,
) -> None:
    """Write ``df`` to ``path``, replacing what was there unless ``replace`` is False.

    With ``replace=False`` the write fails if ``path`` already holds a table,
    so a caller's existing output is never removed without being asked.

    ``order_by`` sorts the rows globally (range-partitioned part files in key
    order). ``single_file`` writes one part file; use it only for reports whose
    size is bounded by the calendar or another small domain. ``partition_by``
    writes one folder per value; with ``single_file`` each folder gets one file,
    otherwise rows are rebalanced by those columns so that each folder gets a
    few well-sized files rather than one small file per task. ``sort_files_by``
    then sorts the rows of each file: long texts that repeat lie side by side, which
    keeps both the files and later shuffles of their rows small.
    ``replace_partitions_only`` overwrites just the partitions present in ``df``
    and leaves the others untouched (dynamic partition overwrite): a rerun of one
    month replaces only that month, and a stopped run leaves the old partitions
    in place because new files are staged until the job commits.
    """
    out = df
    if single_file:
        # A shuffle into one partition, not coalesce(1): coalescing is narrow and would
        # pull the aggregation that produces the report into a single task as well.
        out = out.repartition(*partition_by) if partition_by else out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    elif partition_by:
        # Shuffle by the partition columns so each folder gets a few files of the advisory
        # size; adaptive execution splits a partition value that holds too many rows.
        out = out.hint("rebalance", *partition_by)
        if sort_files_by:
            # Led by the partition columns, this is also the order that a partitioned write needs.
            out = out.sortWithinPartitions(*partition_by, *sort_files_by)
    writer = out.write.mode("overwrite" if replace else "errorifexists")
    # Said for every write: a session may make dynamic overwrite its default, which would keep old partitions.
    writer = writer.option("partitionOverwriteMode", "dynamic" if replace_partitions_only else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Text is written as stored: leading and trailing spaces are part of a value.
        writer = writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
        writer.option("ignoreTrailingWhiteSpace", "false").options(**CSV_QUOTES).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files and sub-folders of the existing ``folder``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {st.getPath().getName() for st in fs.listStatus(hpath)}


def child_values(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Values ``v`` of the ``<prefix>=<v>`` sub-folders of ``folder``."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        st.getPath().getName().split("=", 1)[1]
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix + "=")
    )
