"""Traffic Score and Road Danger Score on small hand-built tables (the rows are made up for the test)."""

import datetime as dt

import pytest

from urbansense.operators import incidents as I
from urbansense.operators import traffic as T

COUNT_SCHEMA = (
    "atd_device_id bigint, read_date timestamp_ntz, intersection_name string, direction string, "
    "movement string, volume bigint, speed_average double"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def counts(spark):
    rows = [
        (1, ts("2019-03-01T08:00:00"), "A", "NB", "THRU", 10, 30.0),
        (1, ts("2019-03-01T08:00:00"), "A", "NB", "THRU", 10, 20.0),
        (1, ts("2019-03-01T08:00:00"), "A", "SB", "THRU", 20, 40.0),
        (1, ts("2019-03-01T08:00:00"), "A", "NB", "LEFT", 99, 5.0),
        (1, ts("2019-03-01T08:15:00"), "A", "NB", "THRU", 10, 40.0),
        (1, ts("2019-03-01T08:30:00"), "A", "NB", "THRU", 0, 0.0),
        (1, ts("2019-03-02T08:00:00"), "A", "NB", "THRU", 50, 44.0),
        (2, ts("2019-03-01T08:00:00"), "B", "NB", "THRU", 150, 30.0),
        (3, ts("2019-03-01T08:00:00"), "C", "NB", "THRU", 10, 30.0),
        (3, ts("2019-03-01T08:00:00"), "C", "NB", "THRU", 10, None),
        # Movement variants are not through traffic.
        (2, ts("2019-03-01T08:00:00"), "B", "NB", "Thru", 500, 10.0),
        (2, ts("2019-03-01T08:00:00"), "B", "NB", "THRU ", 500, 10.0),
    ]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


@pytest.fixture()
def limits(spark):
    return spark.createDataFrame([(1, 40), (2, 60)], "atd_device_id bigint, speed_limit int")


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_clean_counts(counts):
    rows = T.clean_counts(counts).collect()
    assert len(rows) == 7
    got = _by(rows, "atd_device_id", "read_date", "direction")
    r = got[(1, ts("2019-03-01T08:00:00"), "NB")]
    assert (r["sum_volume"], r["sum_speed"], r["overall_average_speed"]) == (20, 500.0, 25.0)
    assert got[(1, ts("2019-03-01T08:30:00"), "NB")]["overall_average_speed"] is None
    r3 = got[(3, ts("2019-03-01T08:00:00"), "NB")]
    assert (r3["sum_volume"], r3["sum_speed"], r3["overall_average_speed"]) == (20, 300.0, 15.0)


def test_volume_is_conserved(counts):
    clean = T.clean_counts(counts)
    total_clean = clean.agg({"sum_volume": "sum"}).first()[0]
    total_intervals = T.combine_intervals(clean).agg({"total_volume": "sum"}).first()[0]
    thru = counts.where("movement = 'THRU'").agg({"volume": "sum"}).first()[0]
    assert total_clean == total_intervals == thru


def test_chain_to_monthly(counts, limits):
    intervals = T.combine_intervals(T.clean_counts(counts))
    assert intervals.count() == 6
    r = _by(intervals.collect(), "atd_device_id", "read_date")[(1, ts("2019-03-01T08:00:00"))]
    assert (r["total_volume"], r["total_speeds"], r["weighted_avg_speed"]) == (40, 1300.0, 32.5)
    limited = T.attach_speed_limits(intervals, limits)
    assert limited.count() == 5
    days = _by(T.intersection_day_score(limited).collect(), "atd_device_id", "day")
    assert days[(1, dt.date(2019, 3, 1))]["traffic_score"] == pytest.approx(0.85)
    assert days[(1, dt.date(2019, 3, 1))]["vol_per_xn_day"] == 50
    assert days[(2, dt.date(2019, 3, 1))]["traffic_score"] == pytest.approx(0.5)
    assert days[(1, dt.date(2019, 3, 2))]["traffic_score"] == pytest.approx(1.1)
    daily = {r["day"]: r["weighted_TS"] for r in T.daily_score(T.intersection_day_score(limited)).collect()}
    assert daily[dt.date(2019, 3, 1)] == pytest.approx(0.5875)
    assert daily[dt.date(2019, 3, 2)] == pytest.approx(1.1)
    monthly = T.monthly_score(T.daily_score(T.intersection_day_score(limited))).collect()
    assert [(r["year"], r["month"]) for r in monthly] == [(2019, 3)]
    assert monthly[0]["traffic_score"] == pytest.approx(0.84375)
    assert [tuple(r) for r in T.monthly_volume(limited).collect()] == [("2019-03", 250)]


def test_duplicate_limit_rows_count_twice(spark, counts):
    limits = spark.createDataFrame([(1, 40), (1, 40), (2, 60), (2, None)], "atd_device_id bigint, speed_limit int")
    limited = T.attach_speed_limits(T.combine_intervals(T.clean_counts(counts)), limits)
    assert T.monthly_volume(limited).first()["total_volume_for_month"] == 2 * 100 + 2 * 150
    days = _by(T.intersection_day_score(limited).collect(), "atd_device_id", "day")
    # The NULL limit leaves only the 60 row in the denominator, while both rows add speed.
    assert days[(2, dt.date(2019, 3, 1))]["traffic_score"] == pytest.approx(2 * 30 * 150 / (60 * 150))
    assert days[(2, dt.date(2019, 3, 1))]["vol_per_xn_day"] == 300


def test_null_intersection_is_dropped_from_scores_but_counts_in_volume(spark, limits):
    rows = [
        (1, ts("2019-05-01T08:00:00"), None, "NB", "THRU", 10, 30.0),
        (1, ts("2019-05-01T08:00:00"), "A", "NB", "THRU", 10, 30.0),
    ]
    limited = T.attach_speed_limits(T.combine_intervals(T.clean_counts(spark.createDataFrame(rows, COUNT_SCHEMA))), limits)
    assert T.intersection_day_score(limited).count() == 1
    assert T.monthly_volume(limited).first()["total_volume_for_month"] == 20


def test_road_danger_example(spark):
    rows = [
        (ts("2019-03-01T00:00:00"), "Crash Urgent"),
        (ts("2019-03-02T00:00:00"), "COLLISION WITH INJURY"),
        (ts("2019-03-03T00:00:00"), "crash urgent"),
        (ts("2019-03-04T00:00:00"), "LOOSE LIVESTOCK"),
        (ts("2019-03-05T00:00:00"), None),
        (ts("2019-04-01T00:00:00"), "TRAFFIC FATALITY"),
    ]
    incidents = spark.createDataFrame(
        [(f"r{i}", d, s) for i, (d, s) in enumerate(rows)],
        "traffic_report_id string, published_date timestamp_ntz, issue_reported string",
    )
    rated = I.incident_severity(I.clean_incidents(incidents))
    assert sorted(r["severity_level"] for r in rated.collect()) == [1, 2, 3, 3]
    volume = spark.createDataFrame([("2019-03", 250)], "month string, total_volume_for_month bigint")
    danger = I.road_danger_score(I.monthly_severity(rated), volume).collect()
    assert [tuple(r) for r in danger] == [("2019-03", 6, 250, 240.0)]


def test_zero_volume_month_has_no_score(spark):
    sev = spark.createDataFrame([("2019-03", 5)], "year_month string, severity_sum bigint")
    vol = spark.createDataFrame([("2019-03", 0)], "month string, total_volume_for_month bigint")
    assert I.road_danger_score(sev, vol).first()["safety_score"] is None


def test_one_step_intervals_equal_two_step(spark, tables_root):
    from urbansense.sources.readers import read_source

    from frames import assert_same_rows, spark_rows

    counts = read_source(spark, str(tables_root / "odd"), "traffic_counts")
    limits = read_source(spark, str(tables_root / "odd"), "posted_limits")
    assert_same_rows(
        spark_rows(T.interval_totals(counts)), spark_rows(T.combine_intervals(T.clean_counts(counts))), rel=1e-12
    )
    two_step = T.monthly_volume(T.attach_speed_limits(T.combine_intervals(T.clean_counts(counts)), limits))
    assert_same_rows(spark_rows(T.monthly_volume_from_counts(counts, limits)), spark_rows(two_step), rel=0)


def test_arrival_lag_ignores_session_time_zone(spark):
    rows = [(1, ts("2019-03-10T01:00:00"), "A", "NB", "THRU", 5, 30.0, ts("2019-03-10T05:00:00"), True)]
    df = spark.createDataFrame(rows, COUNT_SCHEMA + ", ingested_at timestamp_ntz, heavy_vehicle boolean")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        lag = T.arrival_lag(df).first()["max_lag_days"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert lag == pytest.approx(4 / 24)
    share = T.heavy_vehicle_share(df).first()
    assert (share["heavy_volume"], share["total_volume"], share["share"]) == (5, 5, 1.0)


def test_effective_limit_is_the_one_in_force(spark):
    intervals = spark.createDataFrame(
        [(1, ts("2019-01-05T08:00:00"), "A", 10, 300.0, 30.0), (1, ts("2019-06-05T08:00:00"), "A", 10, 300.0, 30.0),
         (1, ts("2020-02-01T08:00:00"), "A", 10, 300.0, 30.0), (2, ts("2019-01-05T08:00:00"), "B", 10, 300.0, 30.0)],
        "atd_device_id bigint, read_date timestamp_ntz, intersection_name string, total_volume bigint, total_speeds double, weighted_avg_speed double",
    )
    limits = spark.createDataFrame(
        [(1, 40, dt.date(2019, 3, 1)), (1, 40, dt.date(2019, 3, 1)), (1, 50, dt.date(2020, 1, 1)), (3, 20, dt.date(2019, 1, 1))],
        "atd_device_id bigint, speed_limit int, effective_date date",
    )
    got = sorted((r["read_date"], r["speed_limit"]) for r in T.attach_effective_limits(intervals, limits).collect())
    # Before the first registry date the earliest limit applies; each bin appears once.
    assert got == [(ts("2019-01-05T08:00:00"), 40), (ts("2019-06-05T08:00:00"), 40), (ts("2020-02-01T08:00:00"), 50)]
