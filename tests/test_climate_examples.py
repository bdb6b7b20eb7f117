"""Readings, monthly means, changes, geocoding and colour bands on hand-built rows (made up for the test)."""

import datetime as dt

import pytest

from urbansense.functions.expressions import confidence_colour, direction_colour
from urbansense.operators import environment as E
from urbansense.operators import maps as M

AQ_SCHEMA = "reading_date date, city string, specie string, median double"


def d(s):
    return dt.date.fromisoformat(s)


def test_period_boundaries(spark):
    dates = ["2018-12-31", "2019-10-31", "2019-11-01", "2019-12-31", "2020-01-01", "2020-11-15"]
    aq = spark.createDataFrame([(d(x), "X", "pm25", 1.0) for x in dates] + [(d("2019-05-01"), "X", "o3", 1.0)], AQ_SCHEMA)
    kept = sorted(r["reading_date"].isoformat() for r in E.select_readings(aq).collect())
    assert kept == ["2018-12-31", "2019-10-31", "2020-01-01", "2020-11-15"]


def test_monthly_mean_and_exact_city_text(spark):
    rows = [(d("2019-03-01"), "X", "pm25", 10.0), (d("2019-03-02"), "X", "pm25", 20.0), (d("2019-03-03"), "X", "pm25", 60.0),
            (d("2019-03-04"), "X ", "pm25", 1.0), (d("2019-03-05"), "X", "pm25", None), (None, "X", "pm25", 99.0)]
    mm = {(r["city"], r["month"]): r["avgMedian"] for r in E.monthly_means(E.select_readings(spark.createDataFrame(rows, AQ_SCHEMA))).collect()}
    assert mm == {("X", "2019-03"): 30.0, ("X ", "2019-03"): 1.0}


def _monthly(spark, values):
    return spark.createDataFrame([("pm25", "X", m, v) for m, v in values], "env string, city string, month string, avgMedian double")


def test_year_on_year_change_and_average(spark):
    monthly = _monthly(spark, [("2019-01", 10.0), ("2019-02", 20.0), ("2020-01", 7.0), ("2020-02", 21.0), ("2020-03", 5.0)])
    ch = {r["month"]: r["diff"] for r in E.lagged_change(monthly, 12).collect()}
    assert ch == {"2020-01": -3.0, "2020-02": 1.0}
    avg = E.average_change(E.lagged_change(monthly, 12)).first()
    assert (avg["diff"], avg["n_months"]) == (-1.0, 2)


def test_month_on_month_gap_breaks_chain(spark):
    monthly = _monthly(spark, [("2019-09", 4.0), ("2019-10", 6.0), ("2020-01", 9.0), ("2020-02", None), ("2020-03", 1.0)])
    ch = {r["month"]: r["diff"] for r in E.lagged_change(monthly, 1).collect()}
    assert ch == {"2019-10": 2.0}


def test_bubble_from_change(spark):
    monthly = _monthly(spark, [("2019-01", 10.0), ("2019-02", 20.0), ("2020-01", 7.0), ("2020-02", 21.0)])
    change = E.average_change(E.lagged_change(monthly, 12))
    conf = spark.createDataFrame([], "env string, city string, CI double")
    geo = spark.createDataFrame([], "city string, latitude double, longitude double")
    b = M.change_bubble_table(change, conf, geo).first()
    assert (b["change"], b["size"], b["direction_colour"], b["confidence_colour"]) == (-1.0, 1.0, "midnightblue", "azure")
    assert (b["Latitude"], b["Longitude"]) == (0.0, 0.0)


@pytest.mark.parametrize(
    "ci,colour",
    [(95.0, "orange"), (94.999, "gold"), (90.0, "gold"), (89.99, "midnightblue"), (85.0, "midnightblue"),
     (84.9, "deepskyblue"), (80.0, "deepskyblue"), (79.9, "lightskyblue"), (50.0, "lightskyblue"),
     (49.9, "azure"), (0.0, "azure"), (None, "azure"), (float("nan"), "azure"), (99.9, "orange")],
)
def test_confidence_bands(spark, ci, colour):
    df = spark.createDataFrame([(ci,)], "ci double")
    assert df.select(confidence_colour("ci")).first()[0] == colour


@pytest.mark.parametrize("diff,colour", [(0.5, "orange"), (0.0, "midnightblue"), (-2.0, "midnightblue"), (None, "midnightblue"), (float("nan"), "midnightblue")])
def test_direction_colour(spark, diff, colour):
    df = spark.createDataFrame([(diff,)], "diff double")
    assert df.select(direction_colour("diff")).first()[0] == colour


def test_geocoding_prefers_rank_then_id_and_matches_exactly(spark):
    cities = spark.createDataFrame([("Ishar",), ("Ishar ",), ("Nowhere",), ("Ishar",)], "city string")
    places = spark.createDataFrame(
        [(5, "Ishar", 2, 1.0, 1.0), (9, "Ishar", 1, 2.0, 2.0), (3, "Ishar", 1, 3.0, 3.0), (4, "ishar", 1, 4.0, 4.0)],
        "place_id bigint, name string, rank int, latitude double, longitude double",
    )
    got = {r["city"]: (r["latitude"], r["longitude"], r["geocoded"]) for r in M.geocode_cities(cities, places).collect()}
    assert got == {"Ishar": (3.0, 3.0, True), "Ishar ": (0.0, 0.0, False), "Nowhere": (0.0, 0.0, False)}
    missing = {r["city"]: r["n_rows"] for r in M.ungeocoded_cities(cities, places).collect()}
    assert missing == {"Ishar ": 1, "Nowhere": 1}


def test_paired_confidence_needs_both(spark):
    conf = spark.createDataFrame(
        [("pm25", "A", 95.0), ("temperature", "A", 10.0), ("pm25", "B", 50.0), ("o3", "B", 1.0)],
        "env string, city string, CI double",
    )
    assert [tuple(r) for r in M.paired_confidence(conf).collect()] == [("A", 95.0, 10.0)]
