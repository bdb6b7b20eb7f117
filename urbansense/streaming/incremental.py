"""Incremental aggregation with exactly-once effect and no unbounded state.

A stream of new rows is cut into micro-batches by Structured Streaming. Each
micro-batch is aggregated on its own, and its partial sums are written to a
folder named after the batch id, replacing anything an earlier attempt of the
same batch left there. The offsets of every batch are logged in the checkpoint
before it runs, so after a stop the last batch is replayed with the same
input and overwrites its own partials: nothing is lost or doubled.

The current result merges all partials per key: sums and counts by summing, a
latest row by taking the maximum. Both merge exactly whatever the batch boundaries,
and NULL stays NULL when every partial is NULL, so the result equals a batch aggregation over all rows. Unlike a
stateful streaming aggregation without a watermark, no state store grows with
every key ever seen, and unlike a watermark, rows arriving weeks late still
count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from urbansense.sources.writers import child_values, path_exists, write_table


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a single file is watched through a one-name
    glob of its folder.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` (or the one file ``path``) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def partial_aggregate(
    stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    partials: Sequence[Column],
    parts_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    partition_by: Sequence[str] = (),
    after_batch: Callable[[str, int, bool], None] | None = None,
) -> StreamingQuery:
    """Start a stream that writes ``prepare(batch).groupBy(keys).agg(*partials)`` per batch.

    ``partials`` must merge by an associative function, such as sums, counts or maxima. With
    ``available_now`` the query processes what is there and stops; otherwise it
    keeps running and looks for new files every ``interval``. Partials are
    written partitioned by ``partition_by`` so readers can prune them, in a few
    files for each value, sorted by the other keys.
    ``after_batch(batch_folder, batch_id, replayed)`` runs once a batch's partials are
    stored; it must be idempotent, since a replayed batch runs it again. ``replayed`` tells
    that an earlier attempt got as far as storing partials, so it may have stopped anywhere after that.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = prepare(batch).groupBy(*keys).agg(*partials)
        folder = f"{parts_dir}/batch={batch_id}"
        replayed = path_exists(batch.sparkSession, folder)
        write_table(part, folder, partition_by=partition_by, sort_files_by=[k for k in keys if k not in partition_by])
        if after_batch is not None:
            after_batch(folder, batch_id, replayed)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def partial_schema(
    spark: SparkSession,
    source_schema: StructType,
    prepare: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    partials: Sequence[Column],
) -> StructType:
    """Schema of the partials, derived without reading any data."""
    empty = spark.createDataFrame([], source_schema)
    return prepare(empty).groupBy(*keys).agg(*partials).schema


def child_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numeric suffixes of the complete ``<prefix>=<n>`` sub-folders of ``folder``."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            suffix = name.split("=", 1)[1]
            if suffix.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(suffix))
    return sorted(ids)


def latest_snapshot(spark: SparkSession, state_dir: str) -> int | None:
    """Id of the last batch folded into the newest complete snapshot, if any."""
    ids = child_ids(spark, f"{state_dir}/snapshots", "upto")
    return ids[-1] if ids else None


def read_partials(spark: SparkSession, parts_dir: str, schema: StructType, state_dir: str | None = None, upto: int | None = None) -> DataFrame:
    """Partials written so far (none yet gives an empty table), or those of batches up to ``upto``.

    With ``state_dir``, the newest snapshot replaces the batches it folded in,
    so a reader lists and opens one snapshot plus the batches written since.
    """
    snapshot = latest_snapshot(spark, state_dir) if state_dir else None
    frames = []
    if snapshot is not None:
        frames.append(spark.read.schema(schema).parquet(f"{state_dir}/snapshots/upto={snapshot}"))
    first, last = -1 if snapshot is None else snapshot, float("inf") if upto is None else upto
    newer = [f"{parts_dir}/batch={n}" for n in child_values(spark, parts_dir, "batch") if first < int(n) <= last]
    if newer:
        with_batch = StructType(list(schema.fields) + [StructField("batch", LongType(), True)])
        frames.append(spark.read.schema(with_batch).option("basePath", parts_dir).parquet(*newer).drop("batch"))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact(
    spark: SparkSession,
    parts_dir: str,
    state_dir: str,
    schema: StructType,
    keys: Sequence[str],
    merge: Sequence[Column],
    partition_by: Sequence[str] = (),
) -> int | None:
    """Fold the newest snapshot and every later batch into a new snapshot.

    The snapshot is written to its own folder named after the last batch it
    holds, without any that a running stream adds meanwhile, and becomes visible only once complete (its ``_SUCCESS`` marker), so
    a stop midway leaves readers on the previous snapshot. Batch folders are
    left in place; only reads get cheaper. Returns the new snapshot id.
    """
    batches = child_ids(spark, parts_dir, "batch")
    if not batches:
        return latest_snapshot(spark, state_dir)
    upto = batches[-1]
    if latest_snapshot(spark, state_dir) == upto:
        return upto
    merged = read_partials(spark, parts_dir, schema, state_dir, upto).groupBy(*keys).agg(*merge)
    merged = merged.select(*[f.name for f in schema.fields])
    sort_by = [k for k in keys if k not in partition_by]
    write_table(merged, f"{state_dir}/snapshots/upto={upto}", partition_by=partition_by, sort_files_by=sort_by)
    return upto


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
