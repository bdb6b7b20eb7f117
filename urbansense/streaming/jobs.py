"""Streaming jobs: keep the study results current while counts, reports and readings arrive.

Each job streams its source table in file (arrival) order, adds the partial
sums of every micro-batch to a folder below ``job_folder``, and returns the
result as it stands once everything available has been processed. Calling a
job again resumes from its checkpoint: new files are added once, files already
processed are not read again.

Sums that are additive per input row (monthly volume, monthly severity, the
monthly sums and counts of readings) are kept directly. The Traffic Score
divides each bin's speed sum by the bin's own volume before weighting, so the
streamed state for scores is the cleaned count table (partial sums per device,
bin, intersection and direction) and the score stages run on its rollup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from urbansense.functions.expressions import month_key, product_if_both, ratio
from urbansense.operators import environment as E
from urbansense.operators import incidents as I
from urbansense.operators import traffic as T
from urbansense.plans.workspace import job_folder
from urbansense.sources.readers import read_source, table_path
from urbansense.sources.schemas import AIR_QUALITY, INCIDENT_REPORTS, TRAFFIC_COUNTS
from urbansense.sources.writers import child_values, path_exists, write_table
from urbansense.streaming.incremental import (
    child_ids,
    compact,
    latest_snapshot,
    partial_aggregate,
    partial_schema,
    read_partials,
    read_stream,
    run_to_completion,
)

# Fold the partial sums into a snapshot once this many batches have been added since the last one.
COMPACT_EVERY = 32


# One stream keeps both the intersections' and the city's daily scores.
DAY_SCORES = "streaming_intersection_day_scores"


class PartialTable:
    """A stream of source rows kept as per-batch partial sums of one aggregation."""

    def __init__(self, source_schema, prepare, keys, partials, partition_by=(), merge=F.sum):
        """``partials`` is a function returning the aggregate columns, built when needed.

        ``merge`` combines the partial values of a key: a sum for sums and counts, a
        maximum for maxima.

        ``partition_by`` names key columns (such as the month) by which the
        partials are laid out, so readers of a few months prune the rest.
        """
        self.source_schema = source_schema
        self.prepare = prepare
        self.keys = list(keys)
        self._partials = partials
        self.partition_by = list(partition_by)
        self._merge = merge

    @property
    def partials(self):
        return list(self._partials())

    def schema(self, spark: SparkSession):
        return partial_schema(spark, self.source_schema, self.prepare, self.keys, self.partials)

    def update(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        max_files_per_trigger: int | None = None,
        compact_every: int = COMPACT_EVERY,
        after_batch=None,
    ) -> None:
        """Process every file of ``source`` not yet processed, adding its partial sums under ``folder``.

        Once ``compact_every`` batches have accumulated since the last
        snapshot, they are folded into a new one. ``after_batch`` is passed to
        :func:`partial_aggregate`.
        """
        stream = read_stream(spark, source, self.source_schema, max_files_per_trigger)
        query = partial_aggregate(
            stream,
            self.prepare,
            self.keys,
            self.partials,
            f"{folder}/parts",
            f"{folder}/checkpoint",
            partition_by=self.partition_by,
            after_batch=after_batch,
        )
        run_to_completion(query)
        self._compact_if_due(spark, folder, compact_every)

    def _compact_if_due(self, spark: SparkSession, folder: str, compact_every: int) -> None:
        snapshot = latest_snapshot(spark, folder)
        pending = [b for b in child_ids(spark, f"{folder}/parts", "batch") if snapshot is None or b > snapshot]
        if len(pending) >= compact_every:
            self.compact(spark, folder)

    def start(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        max_files_per_trigger: int | None = None,
        interval: str = "1 minute",
        after_batch=None,
    ):
        """Keep adding partial sums as files land, until the returned query is stopped.

        After every ``COMPACT_EVERY`` batches, they are folded into a snapshot.
        """

        def tidied(batch_folder: str, batch_id: int, replayed: bool) -> None:
            if after_batch is not None:
                after_batch(batch_folder, batch_id, replayed)
            self._compact_if_due(spark, folder, COMPACT_EVERY)

        stream = read_stream(spark, source, self.source_schema, max_files_per_trigger)
        return partial_aggregate(
            stream,
            self.prepare,
            self.keys,
            self.partials,
            f"{folder}/parts",
            f"{folder}/checkpoint",
            available_now=False,
            interval=interval,
            partition_by=self.partition_by,
            after_batch=tidied,
        )

    def compact(self, spark: SparkSession, folder: str):
        """Fold everything so far into one snapshot; later reads start from it."""
        schema = self.schema(spark)
        merge = [self._merge(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in self.keys]
        return compact(spark, f"{folder}/parts", folder, schema, self.keys, merge, self.partition_by)

    def partials_so_far(self, spark: SparkSession, folder: str) -> DataFrame:
        return read_partials(spark, f"{folder}/parts", self.schema(spark), folder)


def _through_rows(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("movement") == F.lit(T.THROUGH_MOVEMENT))


def _through_rows_by_month(batch: DataFrame) -> DataFrame:
    return _through_rows(batch).withColumn("month", month_key("read_date"))


# Cleaned counts: partial volume and speed sums per device, bin, intersection and direction,
# laid out by the month of the bin.
CLEAN_COUNTS = PartialTable(
    TRAFFIC_COUNTS,
    _through_rows_by_month,
    [*T.COUNT_KEYS, "month"],
    lambda: [F.sum("volume").alias("sum_volume"), F.sum(product_if_both("volume", "speed_average")).alias("sum_speed")],
    partition_by=["month"],
)


def clean_rollup(partials: DataFrame) -> DataFrame:
    """The cleaned count table from its partial sums."""
    return (
        partials.groupBy(*T.COUNT_KEYS)
        .agg(F.sum("sum_volume").alias("sum_volume"), F.sum("sum_speed").alias("sum_speed"))
        .withColumn("overall_average_speed", ratio("sum_speed", "sum_volume"))
    )


def _limited_volume_rows(limits: DataFrame):
    lim = limits.select("atd_device_id")

    def prepare(batch: DataFrame) -> DataFrame:
        rows = _through_rows(batch).join(lim, "atd_device_id", "inner")
        return rows.withColumn("month", month_key("read_date"))

    return prepare


def monthly_volume_table(limits: DataFrame) -> PartialTable:
    """Monthly through volume, counted once per matching limit row, as per-batch partial sums."""
    return PartialTable(
        TRAFFIC_COUNTS,
        _limited_volume_rows(limits),
        ["month"],
        lambda: [F.sum("volume").alias("total_volume_for_month")],
    )


def _rated_incidents(batch: DataFrame) -> DataFrame:
    return I.incident_severity(I.clean_incidents(batch))


# Monthly severity sums of the incident feed.
MONTHLY_SEVERITY = PartialTable(
    INCIDENT_REPORTS,
    _rated_incidents,
    ["year_month"],
    lambda: [F.sum("severity_level").cast("bigint").alias("severity_sum")],
)


def _study_readings(batch: DataFrame) -> DataFrame:
    return E.select_readings(batch).withColumn("month", month_key("reading_date"))


# The latest row of each report of the incident feed.
INCIDENT_REGISTER = PartialTable(
    INCIDENT_REPORTS,
    lambda batch: batch,
    ["traffic_report_id"],
    lambda: [F.max(F.struct(*I.LATEST_FIELDS)).alias("latest")],
    merge=F.max,
)


# Monthly sums and counts of the study readings.
MONTHLY_READINGS = PartialTable(
    AIR_QUALITY,
    _study_readings,
    ["env", "city", "month"],
    lambda: [F.sum("median").alias("sum_median"), F.count("median").alias("n_median")],
)


def _stream_folder(spark: SparkSession, job: str, folder: str, part: str) -> str:
    return f"{job_folder(spark, job, folder)}/{part}"


def _touched_months(spark: SparkSession, batch_folder: str) -> list[str]:
    return child_values(spark, batch_folder, "month")


def _touched_days(spark: SparkSession, batch_folder: str) -> list[dt.date]:
    bins = spark.read.schema("read_date timestamp_ntz").parquet(batch_folder).where(F.col("read_date").isNotNull())
    return sorted(row.day for row in bins.select(F.to_date("read_date").alias("day")).distinct().collect())


def _clean_refresher(spark: SparkSession, state: str):
    """After each batch, rebuild the months it touched in the month-partitioned clean table."""
    clean_path = f"{state}/clean_table"

    def refresh(batch_folder: str, batch_id: int, replayed: bool) -> None:
        months = _touched_months(spark, batch_folder)
        if not months:
            return
        parts = CLEAN_COUNTS.partials_so_far(spark, state).where(F.col("month").isin(*months))
        rolled = clean_rollup(parts).withColumn("month", month_key("read_date"))
        write_table(rolled, clean_path, partition_by=["month"], replace_partitions_only=True)

    return refresh


def _read_month_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A month-partitioned table kept by a stream, without its month column (empty if none yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = StructType(list(schema.fields) + [StructField("month", StringType(), True)])
    return spark.read.schema(full).parquet(path).drop("month")


def day_scores(partials: DataFrame, limits: DataFrame) -> DataFrame:
    """Each intersection's daily Traffic Score from the partial sums of the cleaned counts.

    Every stage groups by device and intersection among others, so one shuffle by
    these two serves them all. A device has few bins a day, so no task gets too many.
    """
    clean = clean_rollup(partials.repartition("atd_device_id", "intersection_name"))
    return T.intersection_day_score(T.attach_speed_limits(T.combine_intervals(clean), limits))


def _day_score_refresher(spark: SparkSession, state: str, limits: DataFrame):
    """After each batch, recompute the intersection-day scores of the days it touched, and the daily scores of their months.

    Scores of a day depend only on that day's bins. Only the touched months are
    read (the partials are laid out by month) and only their folders of the
    score tables are replaced, with the month's other days carried over as they
    are. A replayed batch recomputes its months in full, since the earlier
    attempt may have stopped while it replaced their folders.
    """
    scores_path = f"{state}/intersection_day"
    daily_path = f"{state}/daily"

    def refresh(batch_folder: str, batch_id: int, replayed: bool) -> None:
        months = _touched_months(spark, batch_folder)
        if not months:
            return
        parts = CLEAN_COUNTS.partials_so_far(spark, state).where(F.col("month").isin(*months))
        scored_before = set(months) & set(child_values(spark, scores_path, "month"))
        days = _touched_days(spark, batch_folder) if scored_before and not replayed else None
        if days is not None:
            parts = parts.where(F.to_date("read_date").isin(days))
        scores = day_scores(parts, limits).withColumn("month", month_key("day"))
        if days is not None:
            other_days = _read_months(spark, scores_path, scores.schema, months).where(~F.col("day").isin(days))
            scores = scores.unionByName(other_days)
        write_table(scores, scores_path, partition_by=["month"], replace_partitions_only=True)
        stored = _read_months(spark, scores_path, scores.schema, months)
        daily = T.daily_score(stored.drop("month")).withColumn("month", month_key("day"))
        write_table(daily, daily_path, partition_by=["month"], replace_partitions_only=True)

    return refresh


def _read_months(spark: SparkSession, path: str, schema: StructType, months: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where(F.col("month").isin(*months))


def _day_scores_current(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Bring the day-score stream up to date and read one of its tables (``intersection_day`` or ``daily``)."""
    state = _stream_folder(spark, DAY_SCORES, folder, "clean")
    limits = read_source(spark, folder, "posted_limits")
    refresh = _day_score_refresher(spark, state, limits)
    CLEAN_COUNTS.update(spark, table_path(folder, "traffic_counts"), state, after_batch=refresh)
    no_parts = spark.createDataFrame([], CLEAN_COUNTS.schema(spark))
    scores = day_scores(no_parts, limits)
    schema = (T.daily_score(scores) if table == "daily" else scores).schema
    return _read_month_table(spark, f"{state}/{table}", schema)


def start_day_scores(spark: SparkSession, folder: str, interval: str = "1 minute"):
    """Run the intersection-day score stream until stopped; returns the running query.

    Uses the same state as :func:`streaming_intersection_day_scores`, so the
    job can be called at any time to read the current scores.
    """
    state = _stream_folder(spark, DAY_SCORES, folder, "clean")
    refresh = _day_score_refresher(spark, state, read_source(spark, folder, "posted_limits"))
    return CLEAN_COUNTS.start(spark, table_path(folder, "traffic_counts"), state, interval=interval, after_batch=refresh)


def _clean_counts_current(spark: SparkSession, job: str, folder: str) -> DataFrame:
    state = _stream_folder(spark, job, folder, "clean")
    CLEAN_COUNTS.update(spark, table_path(folder, "traffic_counts"), state, after_batch=_clean_refresher(spark, state))
    no_parts = spark.createDataFrame([], CLEAN_COUNTS.schema(spark))
    return _read_month_table(spark, f"{state}/clean_table", clean_rollup(no_parts).schema)


def _monthly_volume_current(spark: SparkSession, job: str, folder: str) -> DataFrame:
    state = _stream_folder(spark, job, folder, "monthly_volume")
    table = monthly_volume_table(read_source(spark, folder, "posted_limits"))
    table.update(spark, table_path(folder, "traffic_counts"), state)
    return (
        table.partials_so_far(spark, state)
        .groupBy("month")
        .agg(F.sum("total_volume_for_month").alias("total_volume_for_month"))
    )


def _monthly_severity_current(spark: SparkSession, job: str, folder: str) -> DataFrame:
    state = _stream_folder(spark, job, folder, "monthly_severity")
    MONTHLY_SEVERITY.update(spark, table_path(folder, "incident_reports"), state)
    return (
        MONTHLY_SEVERITY.partials_so_far(spark, state)
        .groupBy("year_month")
        .agg(F.sum("severity_sum").cast("bigint").alias("severity_sum"))
    )


# Jobs ---------------------------------------------------------------------------


def streaming_count_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned through-traffic table, kept current as counts arrive, late and re-sent rows included.

    After every micro-batch the months it touched are rebuilt in a
    month-partitioned table, which is what readers see.
    """
    return _clean_counts_current(spark, "streaming_count_cleaning", folder)


def streaming_intersection_day_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each intersection's daily Traffic Score against the posted limits, kept current.

    After every micro-batch only the days that batch touched are rescored.
    """
    return _day_scores_current(spark, folder, "intersection_day")


def streaming_daily_traffic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The city-wide daily Traffic Score, kept current: each batch rescores only the days it touched."""
    return _day_scores_current(spark, folder, "daily")


def streaming_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly through volume at devices with a posted limit, kept current."""
    return _monthly_volume_current(spark, "streaming_monthly_volume", folder)


def streaming_monthly_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sum of incident severity, kept current as reports arrive."""
    return _monthly_severity_current(spark, "streaming_monthly_severity", folder)


def streaming_road_danger_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly Road Danger Score while both counts and incident reports stream in."""
    job = "streaming_road_danger_scores"
    volume = _monthly_volume_current(spark, job, folder)
    severity = _monthly_severity_current(spark, job, folder)
    return I.road_danger_score(severity, volume)


def streaming_air_quality_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly PM2.5 and temperature means per city, kept current as readings arrive."""
    state = _stream_folder(spark, "streaming_air_quality_monthly_means", folder, "monthly")
    MONTHLY_READINGS.update(spark, table_path(folder, "air_quality"), state)
    return (
        MONTHLY_READINGS.partials_so_far(spark, state)
        .groupBy("env", "city", "month")
        .agg(ratio(F.sum("sum_median"), F.sum("n_median")).alias("avgMedian"))
    )


def streaming_incident_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Incident reports classified by severity as they arrive, appended to a table.

    The file sink records every committed batch in its own log, so a restarted
    stream neither repeats nor skips rows, and readers of the table see only
    committed batches.
    """
    out = job_folder(spark, "streaming_incident_severity", folder)
    stream = read_stream(spark, table_path(folder, "incident_reports"), INCIDENT_REPORTS)
    query = (
        _rated_incidents(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{out}/rated")
    )
    run_to_completion(query)
    schema = _rated_incidents(spark.createDataFrame([], INCIDENT_REPORTS)).schema
    if not path_exists(spark, f"{out}/rated"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/rated")


def current_incident_register(spark: SparkSession, state: str) -> DataFrame:
    """The register kept under ``state``: one row per report, as of the last finished batch.

    Safe to read while the stream runs, between batches and during one.
    """
    latest = INCIDENT_REGISTER.partials_so_far(spark, state).groupBy("traffic_report_id").agg(F.max("latest").alias("latest"))
    return latest.select(
        "traffic_report_id",
        "latest.published_date",
        "latest.issue_reported",
        "latest.address",
        "latest.latitude",
        "latest.longitude",
        "latest.traffic_report_status",
        "latest.traffic_report_status_date_time",
    )


def streaming_incident_register(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per incident report, while new reports, status updates and repeats arrive.

    The row with the latest status time counts, whatever the order of arrival, so an older row
    that arrives late changes nothing. Reports of all types and states are kept.
    """
    state = _stream_folder(spark, "streaming_incident_register", folder, "register")
    INCIDENT_REGISTER.update(spark, table_path(folder, "incident_reports"), state)
    return current_incident_register(spark, state)


def start_incident_register(spark: SparkSession, folder: str, interval: str = "1 minute"):
    """Keep the register current until the returned query is stopped.

    Uses the state of :func:`streaming_incident_register`; read it at any time with
    :func:`current_incident_register`.
    """
    state = _stream_folder(spark, "streaming_incident_register", folder, "register")
    return INCIDENT_REGISTER.start(spark, table_path(folder, "incident_reports"), state, interval=interval)
