"""One small city worked by hand: what the jobs return for its tables, all made up for the test."""

from datetime import date, datetime

import pytest

from urbansense.plans import climate
from urbansense.sources.schemas import SOURCE_SCHEMAS

MARCH_2019, MARCH_2020, NOVEMBER = datetime(2019, 3, 4, 8), datetime(2020, 3, 2, 8), datetime(2019, 11, 5, 8)


def table(spark, folder, name, rows):
    """Write rows given as the columns that matter; all others are NULL."""
    schema = SOURCE_SCHEMAS[name]
    spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("city"))

    def count(device, at, volume, speed, direction="NB", movement="THRU"):
        return dict(atd_device_id=device, read_date=at, intersection_name="A", direction=direction, movement=movement, volume=volume, speed_average=speed)

    counts = [count(1, MARCH_2019, 10, 40.0), count(1, MARCH_2019, 10, 20.0), count(1, MARCH_2020, 30, 45.0), count(1, NOVEMBER, 100, 50.0)]
    table(spark, folder, "traffic_counts", [*counts, count(3, MARCH_2019, 7, 10.0), count(1, MARCH_2019, 500, 10.0, movement="U-TURN")])
    table(spark, folder, "detectors", [dict(detector_id=1, detector_status="OK", latitude=30.0, longitude=-97.0), dict(detector_id=2, detector_status="BROKEN")])
    limits = {1: 50, 2: 60}
    table(spark, folder, "posted_limits", [dict(atd_device_id=k, speed_limit=v, effective_date=date(2018, 1, 1)) for k, v in limits.items()])
    reports = [(MARCH_2019, "AUTO/ PED"), (MARCH_2020, "x"), (MARCH_2020, "x"), (MARCH_2020, "BOAT ACCIDENT")]
    table(spark, folder, "incident_reports", [dict(traffic_report_id=str(k), published_date=at, issue_reported=issue) for k, (at, issue) in enumerate(reports)])
    table(spark, folder, "road_ways", [dict(way_id=5, name="Main", maxspeed="30 mph", nodes=[(30.0001, -97.0)])])
    readings = [(date(2019, 3, 1), "pm25", 10.0), (date(2019, 3, 2), "pm25", 20.0), (date(2020, 3, 1), "pm25", 12.0), (date(2019, 11, 5), "pm25", 99.0)]
    readings += [(date(2019, 3, 1), "temperature", 8.0), (date(2019, 11, 5), "o3", 3.0), (date(2019, 11, 6), "o3", None)]
    readings += [(date(2019, 2 + k, 1), "no2", 9.0 * (k >= 3)) for k in range(6)]
    rows = [dict(reading_date=day, country="XX", city="X", specie=specie, median=value) for day, specie, value in readings]
    table(spark, folder, "air_quality", [*rows, dict(reading_date=date(2019, 3, 1), city="x", specie="pm25", median=1.0)])
    return folder


def rows_of(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


near = pytest.approx


def test_daily_series_and_species(spark, city):
    study = [row for row in rows_of(climate.study_daily_series(spark, city)) if row[1] == "X"]
    assert [(row[0], row[2], row[3]) for row in study] == [
        (date(2019, 3, 1), "pm25", 10.0), (date(2019, 3, 1), "temperature", 8.0), (date(2019, 3, 2), "pm25", 20.0), (date(2020, 3, 1), "pm25", 12.0)
    ]
    assert len(rows_of(climate.city_daily_series(spark, city))) == 5
    means = {(r.env, r.city, r.month): (r.avgMedian, r.n_days) for r in climate.species_monthly_means(spark, city).collect()}
    assert means["o3", "X", "2019-11"] == (3.0, 1) and means["pm25", "X", "2019-11"] == (99.0, 1) and means["pm25", "x", "2019-03"] == (1.0, 1)
    sure = {(r.env, r.city): r for r in climate.species_change_confidence(spark, city).collect()}
    # Of the 20 orders of three 0s and three 9s, the six rotations of the sorted one spread as far.
    assert (sure["no2", "X"]["mean"], sure["no2", "X"].S_diff) == (4.5, 13.5) and sure["no2", "X"].CI == near(70, abs=5)
    assert sure["pm25", "X"].CI == 0
