"""Properties of the traffic operators on generated count tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from urbansense.operators import traffic as T

from frames import assert_same_rows, spark_rows

SCHEMA = (
    "atd_device_id bigint, read_date timestamp_ntz, intersection_name string, direction string, "
    "movement string, volume bigint, speed_average double"
)
BASE = dt.datetime(2019, 3, 1, 8, 0)

row = st.tuples(
    st.integers(1, 3),
    st.integers(0, 3).map(lambda q: BASE + dt.timedelta(minutes=15 * q)),
    st.sampled_from(["A", "B", None]),
    st.sampled_from(["NB", "SB", None]),
    st.sampled_from(["THRU", "THRU", "Thru", "LEFT TURN"]),
    st.one_of(st.none(), st.integers(0, 60)),
    st.one_of(st.none(), st.floats(0, 90, allow_nan=False)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_mean_speed_lies_between_row_speeds(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    clean = {
        (r["atd_device_id"], r["read_date"], r["intersection_name"], r["direction"]): r
        for r in T.clean_counts(df).collect()
    }
    groups = {}
    for dev, t, name, direction, movement, vol, speed in rows:
        if movement == "THRU":
            groups.setdefault((dev, t, name, direction), []).append((vol, speed))
    assert set(clean) == set(groups)
    for key, members in groups.items():
        r = clean[key]
        known = [(v, s) for v, s in members if v is not None]
        assert r["sum_volume"] == (sum(v for v, _ in known) if known else None)
        if all(s is not None for _, s in known) and r["overall_average_speed"] is not None:
            speeds = [s for v, s in known if v > 0]
            assert min(speeds) - 1e-9 <= r["overall_average_speed"] <= max(speeds) + 1e-9


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 7))
def test_scores_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    limits = spark.createDataFrame([(1, 40), (2, 30), (2, 35)], "atd_device_id bigint, speed_limit int")

    def chain(counts):
        return T.daily_score(T.intersection_day_score(T.attach_speed_limits(T.interval_totals(counts), limits)))

    assert_same_rows(spark_rows(chain(df.repartition(parts))), spark_rows(chain(df.coalesce(1))), rel=1e-12)
