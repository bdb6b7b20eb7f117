"""Worked examples of shift dates and of scores as they were known earlier."""

import random
from datetime import datetime, timedelta

import pytest

from urbansense.operators import traffic as T
from urbansense.operators.changepoint import shift_dates


def shifts(spark, series):
    rows = [(name, f"{k:02d}", None if x is None else float(x)) for name, values in series.items() for k, x in enumerate(values, 1)]
    random.Random(1).shuffle(rows)
    found = shift_dates(spark.createDataFrame(rows, "name string, month string, value double"), ["name"], "month", "value").collect()
    return {r["name"]: tuple(r)[1:] for r in found}


def test_shift_lies_where_the_sum_of_deviations_is_farthest_from_zero(spark):
    found = shifts(
        spark,
        {
            "level": [1.0, 1, 1, 5, 5],
            "gap": [1.0, None, 1, float("nan"), 5, 5],
            "flat": [0.1] * 7,
            "zero": [0.0, 0.0],
            "single": [3.0],
            "none": [None, None],
            # The sums are 1, 0, 1, 0: equally far twice, so the first counts, also where rounding makes the second larger.
            "tie": [2.0, 0, 2, 0],
            "near tie": [0.3, 0.1, 0.3 + 1e-15, 0.1],
            "down": [9.0, 9, 0, 0, 0, 0],
        },
    )
    assert found["level"] == (5, "03", "04", 1.0, 5.0)
    assert found["gap"] == (4, "03", "05", 1.0, 5.0)
    assert found["down"] == (6, "02", "03", 9.0, 0.0)
    assert found["tie"] == (4, "01", "02", 2.0, pytest.approx(2 / 3))
    assert found["near tie"][:3] == (4, "01", "02")
    assert found["flat"] == (7, None, None, None, None)
    assert found["zero"] == (2, None, None, None, None) and found["single"] == (1, None, None, None, None)
    assert "none" not in found


COUNTS = "atd_device_id long, read_date timestamp_ntz, movement string, intersection_name string, volume long, speed_average double, ingested_at timestamp_ntz"


def test_a_revision_knows_only_what_had_arrived(spark):
    march, over = datetime(2019, 3, 31, 23, 45), datetime(2019, 4, 1)
    day = timedelta(days=1)
    arrivals = [(10.0, over + day - timedelta(microseconds=1)), (20.0, over + day), (40.0, over + 7 * day), (80.0, over + 30 * day)]
    rows = [(1, march, "THRU", "x", 1, speed, at) for speed, at in arrivals]
    # December ends with the year, and a month that arrives late has no early score.
    rows += [(1, datetime(2019, 12, 5), "THRU", "x", 1, 50.0, datetime(2020, 1, 10)), (1, datetime(2019, 12, 5), "LEFT TURN", "x", 1, 5.0, march)]
    rows += [(1, datetime(2020, 1, 5), "THRU", "x", None, None, march)]
    limits = spark.createDataFrame([(1, 10)], "atd_device_id long, speed_limit int")
    found = {(r.year, r.month): tuple(r)[2:] for r in T.score_revisions(spark.createDataFrame(rows, COUNTS), limits).collect()}
    assert found == {(2019, 3): (1.0, 1.5, pytest.approx(7 / 3), 3.75), (2019, 12): (None, None, 5.0, 5.0), (2020, 1): (None,) * 4}


def test_revisions_equal_scoring_the_rows_that_had_arrived(spark, tables_root):
    counts = spark.read.parquet(str(tables_root / "odd/traffic_counts.parquet"))
    limits = spark.read.parquet(str(tables_root / "odd/posted_limits.parquet"))
    found = {(r.year, r.month): r for r in T.score_revisions(counts, limits).collect()}
    for name, days in {"score_day_1": 1, "score_day_7": 7, "score_day_30": 30, "final_score": 10_000}.items():
        arrived = counts.where(f"ingested_at < timestampadd(DAY, {days}, cast(add_months(trunc(read_date, 'MM'), 1) as timestamp_ntz))")
        scored = T.intersection_day_score(T.attach_speed_limits(T.interval_totals(arrived), limits))
        expected = {(r.year, r.month): r.traffic_score for r in T.monthly_score(T.daily_score(scored)).collect()}
        assert {key: r[name] for key, r in found.items() if r[name] is not None} == {k: pytest.approx(v, rel=1e-12) for k, v in expected.items() if v is not None}
    assert found.keys() == expected.keys()
