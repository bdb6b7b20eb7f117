"""Worked examples of detector outages, lost volume and peak hours."""

from datetime import date, datetime

from urbansense.operators.coverage import detector_outages, peak_hours, through_volume_accounting

COUNTS = "atd_device_id long, read_date timestamp_ntz, movement string, intersection_name string, volume long"


def test_outages_lie_between_days_with_rows(spark):
    rows = [(1, datetime(2019, 3, day, 23, 45), "LEFT TURN", None, None) for day in (1, 2, 2, 5, 7)] + [(2, datetime(2019, 3, 1), "THRU", "x", 1)]
    detectors = spark.createDataFrame([(2, "OK")], "detector_id long, detector_status string")
    found = detector_outages(spark.createDataFrame(rows, COUNTS), detectors).collect()
    assert sorted(map(tuple, found)) == [(1, date(2019, 3, 3), date(2019, 3, 4), 2, None), (1, date(2019, 3, 6), date(2019, 3, 6), 1, None)]


def test_each_row_has_the_first_fate_that_applies(spark):
    at = datetime(2019, 3, 31, 23, 45)
    rows = [(1, at, " thru", None, 1), (3, at, "THRU ", "x", 2), (3, at, "THRU", None, 4), (1, at, "THRU", None, None), (1, at, "THRU", "", 8), (1, at, "THRU", "", 8), (1, at, "U-TURN", "x", 16)]
    limits = spark.createDataFrame([(1, None), (1, 30)], "atd_device_id long, speed_limit int")
    found = through_volume_accounting(spark.createDataFrame(rows, COUNTS), limits).collect()
    assert {row.fate: (row.month, row.n_rows, row.volume) for row in found} == {
        "spelling": ("2019-03", 2, 3),
        "no limit": ("2019-03", 1, 4),
        "no name": ("2019-03", 1, None),
        "used": ("2019-03", 2, 16),
    }


def test_peak_is_the_earliest_of_the_busiest_hours(spark):
    first = [(7, 45, 30), (8, 0, 50), (8, 15, 20), (17, 30, 100)]
    rows = [(1, datetime(2019, 1, 1, h, m), "THRU", "x", v) for h, m, v in first]
    rows += [(1, datetime(2020, 10, 31, h), "THRU", "x", v) for h, v in ((9, 5), (6, 5), (3, None))]
    rows += [(1, datetime(2020, 11, 1, 4), "THRU", "x", 900), (1, datetime(2020, 2, 1, 4), "THRU ", "x", 900)]
    rows += [(2, datetime(2019, 1, 1), "THRU", "x", 5), (2, datetime(2020, 1, 1), "THRU", "x", 0)]
    found = peak_hours(spark.createDataFrame(rows, COUNTS), 2019, 2020).collect()
    assert list(map(tuple, found)) == [(1, 17, 0.5, 6, 0.5)]
