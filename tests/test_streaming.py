"""Streaming jobs equal their batch jobs whatever the batch boundaries, across stops and restarts."""

import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from urbansense.plans import danger, reload, traffic
from urbansense.plans import climate
from urbansense.sources.readers import read_source
from urbansense.sources.schemas import INCIDENT_REPORTS, POSTED_LIMITS, TRAFFIC_COUNTS
from urbansense.streaming import incremental
from urbansense.streaming import jobs as streaming

from frames import assert_same_rows, spark_rows

STATIC = ("posted_limits", "detectors", "road_ways", "places")
STREAMED = ("traffic_counts", "incident_reports", "air_quality")


def _split(src: Path, dst: Path, name: str, pieces: int, upto: int) -> None:
    """Write the first ``upto`` of ``pieces`` slices of a table, in file order, as separate files."""
    table = pq.read_table(src / f"{name}.parquet")
    out = dst / f"{name}.parquet"
    out.mkdir(parents=True, exist_ok=True)
    step = -(-table.num_rows // pieces)
    for i in range(upto):
        target = out / f"part-{i:03d}.parquet"
        if not target.exists():
            pq.write_table(table.slice(i * step, step), target)


def _stage(tables_root: Path, dst: Path, upto: int, pieces: int = 4) -> None:
    src = tables_root / "odd"
    for name in STATIC:
        target = dst / f"{name}.parquet"
        if not target.exists():
            dst.mkdir(parents=True, exist_ok=True)
            pq.write_table(pq.read_table(src / f"{name}.parquet"), target)
    for name in STREAMED:
        _split(src, dst, name, pieces, upto)


CASES = [
    (streaming.streaming_count_cleaning, traffic.count_cleaning, 1e-9),
    (streaming.streaming_intersection_day_scores, traffic.intersection_day_scores, 1e-9),
    (streaming.streaming_daily_traffic_scores, traffic.daily_traffic_scores, 1e-9),
    (streaming.streaming_monthly_volume, traffic.monthly_volume_totals, 0),
    (streaming.streaming_incident_severity, danger.incident_severity, 0),
    (streaming.streaming_monthly_severity, danger.monthly_severity, 0),
    (streaming.streaming_road_danger_scores, danger.road_danger_scores, 1e-12),
    (streaming.streaming_air_quality_monthly_means, climate.air_quality_monthly_means, 1e-9),
]


@pytest.mark.parametrize("stream_job,batch_job,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_resumes_and_matches_batch(spark, tables_root, tmp_path, stream_job, batch_job, rel):
    folder = tmp_path / "feed"
    _stage(tables_root, folder, upto=2)
    first = spark_rows(stream_job(spark, str(folder)))
    partial_batch = spark_rows(batch_job(spark, str(folder)))
    assert_same_rows(first, partial_batch, rel=rel, abs_tol=1e-9)

    # More files land, late rows for earlier months among them; the stream resumes.
    _stage(tables_root, folder, upto=4)
    second = spark_rows(stream_job(spark, str(folder)))
    # Restarting with nothing new must neither lose nor double rows.
    third = spark_rows(stream_job(spark, str(folder)))
    full_batch = spark_rows(batch_job(spark, str(folder)))
    assert_same_rows(second, full_batch, rel=rel, abs_tol=1e-9)
    assert_same_rows(third, full_batch, rel=rel, abs_tol=1e-9)


def test_batch_boundaries_do_not_matter(spark, tables_root, tmp_path):
    folder = tmp_path / "feed"
    _stage(tables_root, folder, upto=6, pieces=6)
    state = tmp_path / "state"
    streaming.CLEAN_COUNTS.update(spark, str(folder / "traffic_counts.parquet"), str(state), max_files_per_trigger=1)
    from urbansense.streaming.incremental import child_ids

    assert child_ids(spark, str(state / "parts"), "batch") == list(range(6))
    months = list((state / "parts").glob("batch=*/month=*"))
    assert months and all(len(list(month.glob("*.parquet"))) == 1 for month in months)
    parts = streaming.CLEAN_COUNTS.partials_so_far(spark, str(state))
    streamed = spark_rows(streaming.clean_rollup(parts))
    expected = spark_rows(traffic.count_cleaning(spark, str(folder)))
    assert_same_rows(streamed, expected, rel=1e-9, abs_tol=1e-9)


def test_day_scores_shuffle_sorted_partials_once(spark, tables_root, tmp_path):
    folder, state = str(tables_root / "sf0.001"), tmp_path / "state"
    streaming.CLEAN_COUNTS.update(spark, f"{folder}/traffic_counts.parquet", str(state))
    for file in (state / "parts").glob("batch=0/month=*/*.parquet"):
        rows = pq.ParquetFile(file).read(["atd_device_id", "read_date"]).to_pylist()
        keys = [(row["atd_device_id"], row["read_date"]) for row in rows]
        assert keys == sorted(keys)
    scores = streaming.day_scores(streaming.CLEAN_COUNTS.partials_so_far(spark, str(state)), read_source(spark, folder, "posted_limits"))
    plan = spark._jvm.PythonSQLUtils.explainString(scores._jdf.queryExecution(), "formatted")
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_month_reload_in_any_order_with_reruns(spark, tables_root, tmp_path):
    folder = str(tables_root / "odd")
    counts = read_source(spark, folder, "traffic_counts")
    months = sorted(r[0] for r in counts.selectExpr("date_format(read_date, 'yyyy-MM')").distinct().collect())
    table = str(tmp_path / "clean_by_month")
    order = months[1::2] + months[::2]
    for m in order:
        reload.reload_months(counts, table, [m])
    # Re-run two months, one of them twice.
    reload.reload_months(counts, table, [months[0]])
    reload.reload_months(counts, table, [months[-1], months[0]])
    schema = traffic.cleaned(spark, folder).schema
    stored = reload.read_clean_table(spark, table, schema)
    per_month = stored.groupBy("month").count().collect()
    assert sorted(r["month"] for r in per_month) == months
    actual = spark_rows(stored.drop("month"))
    expected = spark_rows(traffic.cleaned(spark, folder))
    assert_same_rows(actual, expected, rel=1e-12, abs_tol=1e-12)


def test_month_reload_replaces_only_its_month(spark, tables_root, tmp_path):
    folder = str(tables_root / "odd")
    counts = read_source(spark, folder, "traffic_counts")
    table = str(tmp_path / "clean_by_month")
    reload.reload_months(counts, table, ["2019-03", "2019-04"])
    schema = traffic.cleaned(spark, folder).schema
    before = reload.read_clean_table(spark, table, schema).where("month = '2019-04'").count()
    # A run over an empty input for March empties March and leaves April alone.
    reload.reload_months(counts.where("false"), table, ["2019-03"])
    after = reload.read_clean_table(spark, table, schema)
    assert after.where("month = '2019-04'").count() == before
    assert before > 0 == after.where("month = '2019-03'").count()
    # A reload of everything drops months that the source no longer has.
    reload.reload_months(counts.where("read_date >= '2020-01-01'"), table)
    assert reload.read_clean_table(spark, table, schema).where("month < '2020'").count() == 0


def test_month_reload_reads_its_counts_once(spark, tmp_path):
    """Counts made up for the test; one has no time, so it belongs to no month."""
    read = spark.sparkContext.accumulator(0)

    def count(k):
        read.add(1)
        at = datetime(2019, 3 + k % 2, 1, k) if k else None
        return (k, 1, at, "a", "NB", "THRU", False, 5, 30.0, 1.0, 1.0, 1.0, 900, datetime(2019, 5, 1))

    counts = spark.createDataFrame(spark.sparkContext.parallelize(range(6), 2).map(count), TRAFFIC_COUNTS)
    table = str(tmp_path / "clean_by_month")
    for times in (1, 2):
        reload.reload_months(counts, table)
        assert read.value == 6 * times
        assert sorted((r.month, r.read_date.hour) for r in spark.read.parquet(table).collect()) == [
            ("2019-03", 2), ("2019-03", 4), ("2019-04", 1), ("2019-04", 3), ("2019-04", 5)]


def test_compaction_keeps_the_result(spark, tables_root, tmp_path):
    folder = tmp_path / "feed"
    _stage(tables_root, folder, upto=3, pieces=6)
    state = str(tmp_path / "state")
    source = str(folder / "traffic_counts.parquet")
    table = streaming.CLEAN_COUNTS
    table.update(spark, source, state, max_files_per_trigger=1, compact_every=2)
    from urbansense.streaming.incremental import latest_snapshot

    assert latest_snapshot(spark, state) == 2
    _stage(tables_root, folder, upto=6, pieces=6)
    table.update(spark, source, state, max_files_per_trigger=1, compact_every=100)
    assert latest_snapshot(spark, state) == 2
    rows = spark_rows(streaming.clean_rollup(table.partials_so_far(spark, state)))
    expected = spark_rows(traffic.count_cleaning(spark, str(folder)))
    assert_same_rows(rows, expected, rel=1e-9, abs_tol=1e-9)
    table.compact(spark, state)
    assert latest_snapshot(spark, state) == 5
    rows = spark_rows(streaming.clean_rollup(table.partials_so_far(spark, state)))
    assert_same_rows(rows, expected, rel=1e-9, abs_tol=1e-9)


def test_long_running_stream_picks_up_new_files(spark, tables_root, tmp_path):
    import time

    folder = tmp_path / "feed"
    _stage(tables_root, folder, upto=2)
    state = str(tmp_path / "state")
    table = streaming.MONTHLY_SEVERITY
    query = table.start(spark, str(folder / "incident_reports.parquet"), state, interval="1 second")
    try:
        query.processAllAvailable()
        _stage(tables_root, folder, upto=4)
        time.sleep(2)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark_rows(
        table.partials_so_far(spark, state).groupBy("year_month").agg({"severity_sum": "sum"}).withColumnRenamed("sum(severity_sum)", "severity_sum")
    )
    expected = spark_rows(danger.monthly_severity(spark, str(folder)))
    assert_same_rows(got, expected, rel=0)


def test_stopped_month_reload_leaves_no_partial_month(spark, tables_root, tmp_path):
    """A run that died before committing leaves only a staging folder, which readers skip."""
    folder = str(tables_root / "odd")
    counts = read_source(spark, folder, "traffic_counts")
    table = tmp_path / "clean_by_month"
    reload.reload_months(counts, str(table), ["2019-03"])
    schema = traffic.cleaned(spark, folder).schema
    before = spark_rows(reload.read_clean_table(spark, str(table), schema))
    # Leftovers of a job stopped midway: staged files never moved into place.
    staged = table / ".spark-staging-0000" / "month=2019-03"
    staged.mkdir(parents=True)
    junk = spark.createDataFrame([(1, None, "X", "NB", 999, 1.0, 1.0)], schema)
    junk.write.mode("overwrite").parquet(str(staged / "junk"))
    assert_same_rows(spark_rows(reload.read_clean_table(spark, str(table), schema)), before, rel=0)
    reload.reload_months(counts, str(table), ["2019-03"])
    assert_same_rows(spark_rows(reload.read_clean_table(spark, str(table), schema)), before, rel=0)


def test_streams_over_empty_feeds_give_empty_tables(spark, tables_root, tmp_path):
    folder = tmp_path / "feed"
    _stage(tables_root, folder, upto=0)
    for job in (streaming.streaming_count_cleaning, streaming.streaming_intersection_day_scores,
                streaming.streaming_incident_severity, streaming.streaming_road_danger_scores):
        assert job(spark, str(folder)).count() == 0


def test_reload_resumes_missing_months(spark, tables_root, tmp_path):
    folder = str(tables_root / "odd")
    counts = read_source(spark, folder, "traffic_counts")
    table = str(tmp_path / "clean_by_month")
    months = reload.months_in(counts)
    reload.reload_months(counts, table, months[:5])
    assert reload.reload_missing_months(counts, table) == months[5:]
    assert reload.reload_missing_months(counts, table) == []
    schema = traffic.cleaned(spark, folder).schema
    actual = spark_rows(reload.read_clean_table(spark, table, schema).drop("month"))
    assert_same_rows(actual, spark_rows(traffic.cleaned(spark, folder)), rel=1e-12, abs_tol=1e-12)


def test_stream_rescores_only_the_months_a_batch_touched(spark, tables_root, tmp_path):
    import pyarrow.compute as pc

    folder = tmp_path / "feed"
    _stage(tables_root, folder, upto=4)
    streaming.streaming_intersection_day_scores(spark, str(folder))
    from urbansense.plans.workspace import job_folder

    scores = Path(job_folder(spark, "streaming_intersection_day_scores", str(folder))) / "clean" / "intersection_day"

    def files_by_month():
        return {d.name: sorted(p.name for p in d.iterdir()) for d in scores.iterdir() if d.name.startswith("month=")}

    before = files_by_month()
    # Late rows for March 2019 only land in a new file.
    table = pq.read_table(tables_root / "odd" / "traffic_counts.parquet")
    start = pc.greater_equal(table["read_date"], pc.strptime("2019-03-01", "%Y-%m-%d", "us"))
    end = pc.less(table["read_date"], pc.strptime("2019-04-01", "%Y-%m-%d", "us"))
    pq.write_table(table.filter(pc.and_(start, end)), folder / "traffic_counts.parquet" / "part-900.parquet")
    streaming.streaming_intersection_day_scores(spark, str(folder))
    after = files_by_month()
    changed = {m for m in after if after[m] != before.get(m)}
    assert changed == {"month=2019-03"}


def _deliver_counts(spark, folder, days):
    """Add a file of counts made up for the test: missing names and volumes, repeated rows, a device without a limit."""
    bins = [(device, datetime(2019, 3, day, hour), name, way, volume) for day in days for device in (1, 2, 3) for hour in (0, 23)
            for name, way, volume in (("a", "NB", 5 + hour), ("a", "SB", None), (None, "NB", 7), ("", None, 0))]
    rows = [(1, device, at, name, way, "THRU", False, volume, 30.0, 1.0, 1.0, 1.0, 900, at) for device, at, name, way, volume in bins + bins[:3]]
    spark.createDataFrame(rows, TRAFFIC_COUNTS).coalesce(1).write.mode("append").parquet(str(folder / "traffic_counts.parquet"))


def _post_limits(spark, folder):
    limits = [(1, 40, None, None), (2, None, None, None), (2, 50, None, None)]
    spark.createDataFrame(limits, POSTED_LIMITS).write.parquet(str(folder / "posted_limits.parquet"))


def _assert_day_scores_match_batch(spark, folder):
    for stream_job, batch_job in ((streaming.streaming_intersection_day_scores, traffic.intersection_day_scores),
                                  (streaming.streaming_daily_traffic_scores, traffic.daily_traffic_scores)):
        expected = spark_rows(batch_job(spark, str(folder)))
        assert_same_rows(spark_rows(stream_job(spark, str(folder))), expected, rel=1e-9, abs_tol=1e-9)


def test_a_batch_rescores_only_its_days(spark, tmp_path, monkeypatch):
    _post_limits(spark, tmp_path)
    _deliver_counts(spark, tmp_path, [4, 5, 6])
    _assert_day_scores_match_batch(spark, tmp_path)
    scored, day_scores = set(), streaming.day_scores

    def watched(partials, limits):
        scored.update(row.day for row in partials.select(F.dayofmonth("read_date").alias("day")).distinct().collect())
        return day_scores(partials, limits)

    monkeypatch.setattr(streaming, "day_scores", watched)
    _deliver_counts(spark, tmp_path, [5, 7])
    _assert_day_scores_match_batch(spark, tmp_path)
    assert scored == {5, 7}


def test_a_stop_while_scores_are_replaced_loses_no_day(spark, tmp_path, monkeypatch):
    _post_limits(spark, tmp_path)
    _deliver_counts(spark, tmp_path, [4, 5])
    streaming.streaming_intersection_day_scores(spark, str(tmp_path))
    write_table = streaming.write_table

    def stopped(rows, path, **options):
        write_table(rows, path, **options)
        Path(path, "month=2019-03").rename(tmp_path / "not yet in place")
        raise RuntimeError("stopped")

    monkeypatch.setattr(streaming, "write_table", stopped)
    _deliver_counts(spark, tmp_path, [6])
    with pytest.raises(Exception, match="stopped"):
        streaming.streaming_intersection_day_scores(spark, str(tmp_path))
    monkeypatch.setattr(streaming, "write_table", write_table)
    _assert_day_scores_match_batch(spark, tmp_path)


def test_running_day_score_stream_matches_batch(spark, tables_root, tmp_path):
    import time

    folder = tmp_path / "feed"
    _stage(tables_root, folder, upto=2)
    query = streaming.start_day_scores(spark, str(folder), interval="1 second")
    try:
        query.processAllAvailable()
        _stage(tables_root, folder, upto=4)
        time.sleep(2)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark_rows(streaming.streaming_intersection_day_scores(spark, str(folder)))
    assert_same_rows(got, spark_rows(traffic.intersection_day_scores(spark, str(folder))), rel=1e-9, abs_tol=1e-9)


def test_compaction_leaves_out_a_batch_that_lands_meanwhile(spark, tmp_path, monkeypatch):
    parts, state = str(tmp_path / "parts"), str(tmp_path / "state")
    for batch in range(3):
        spark.createDataFrame([(1, 10**batch)], "k int, n long").write.parquet(f"{parts}/batch={batch}")
    listed = incremental.child_ids

    def before_the_last(session, folder, prefix):
        found = listed(session, folder, prefix)
        return found[:-1] if prefix == "batch" else found

    monkeypatch.setattr(incremental, "child_ids", before_the_last)
    schema = spark.read.parquet(f"{parts}/batch=0").schema
    assert incremental.compact(spark, parts, state, schema, ["k"], [F.sum("n").alias("n")]) == 1
    assert sum(row.n for row in incremental.read_partials(spark, parts, schema, state).collect()) == 111


def test_register_keeps_the_latest_row_in_any_order_of_arrival(spark, tmp_path):
    """Reports and updates made up for the test."""
    start = datetime(2020, 3, 1, 17, 32)
    rng = random.Random(4)
    rows = []
    for k in range(60):
        for update in range(rng.randint(1, 5)):
            row = (f"R{k % 50}", start, rng.choice([None, "Crash Urgent", "x"]), None, 30.0 + k, None, f"{k} {update}", "ARCHIVED" if update else "ACTIVE", start + timedelta(hours=100 * update + k))
            rows += [row] * rng.choice([1, 1, 2])
    latest = {}
    for row in rows:
        if row[0] not in latest or row[-1] > latest[row[0]][-1]:
            latest[row[0]] = row
    for order in range(2):
        rng.shuffle(rows)
        folder, arrived = tmp_path / f"feed{order}", 0
        for share in (20, 21, len(rows)):
            frame = spark.createDataFrame(rows[arrived:share], INCIDENT_REPORTS)
            frame.coalesce(1).write.mode("append").parquet(str(folder / "incident_reports.parquet"))
            arrived = share
            register = {r.traffic_report_id: r for r in streaming.streaming_incident_register(spark, str(folder)).collect()}
            assert register.keys() == {row[0] for row in rows[:share]}
        assert {(r.traffic_report_id, r.address, r.issue_reported, r.traffic_report_status, r.traffic_report_status_date_time) for r in register.values()} == {
            (row[0], row[6], row[2], row[7], row[8]) for row in latest.values()
        }


def test_running_stream_folds_its_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streaming, "COMPACT_EVERY", 2)
    folder = tmp_path / "feed"
    for k in range(5):
        frame = spark.createDataFrame([(f"R{j}", datetime(2020, 1, 1), "x", None, None, None, "a", "ACTIVE", datetime(2020, 1, 1, k)) for j in range(k + 1)], INCIDENT_REPORTS)
        frame.coalesce(1).write.mode("append").parquet(str(folder / "incident_reports.parquet"))
        query = streaming.start_incident_register(spark, str(folder), "0 seconds")
        query.processAllAvailable()
        query.stop()
    state = streaming._stream_folder(spark, "streaming_incident_register", str(folder), "register")
    assert incremental.latest_snapshot(spark, state) == 3
    register = streaming.current_incident_register(spark, state).collect()
    assert sorted((r.traffic_report_id, r.traffic_report_status_date_time.hour) for r in register) == [(f"R{j}", 4) for j in range(5)]
