"""Confidence jobs on the test tables against a brute-force estimate with numpy.

mean and S_diff must be exact; CI must lie within 8 of 99.9 times the share of
orderings with a strictly smaller range, estimated here from 20,000 random
orderings per series (its sampling error is far below the bound).
"""

import math

import numpy as np
import pytest

from urbansense.functions.expressions import CONFIDENCE_BANDS, CONFIDENCE_DEFAULT
from urbansense.plans import climate, reference_sql

from frames import duckdb_rows

DRAWS = 20_000


def _range(values: np.ndarray) -> np.ndarray:
    """CUSUM range along the last axis, in units of the values (rows are orderings)."""
    path = np.cumsum(values - values.mean(axis=-1, keepdims=True), axis=-1)
    return path.max(axis=-1) - path.min(axis=-1)


def _share_smaller(xs: list[float], seed: int) -> float:
    q = np.round(np.asarray(xs) * 1_000_000).astype(np.int64)
    m, total = len(q), int(q.sum())

    def scaled(arr):
        k = np.arange(1, m + 1)
        path = m * np.cumsum(arr, axis=-1) - k * total
        return np.maximum(path.max(axis=-1), 0) - np.minimum(path.min(axis=-1), 0)

    r0 = scaled(q)
    rng = np.random.default_rng(seed)
    perms = rng.permuted(np.tile(q, (DRAWS, 1)), axis=1)
    return float((scaled(perms) < r0).mean())


def _series(rows, key_len):
    series = {}
    for r in sorted(rows, key=lambda r: r[: key_len + 1]):
        series.setdefault(tuple(r[:key_len]), []).append(r[key_len + 1])
    return series


def _check(conf_rows, series, keys):
    assert len(conf_rows) == len(series)
    for i, r in enumerate(conf_rows):
        xs = series[tuple(r[k] for k in keys)]
        assert r["mean"] == pytest.approx(float(np.mean(xs)), rel=1e-12)
        assert r["S_diff"] == pytest.approx(float(_range(np.asarray(xs))), rel=1e-9, abs=1e-9)
        p = _share_smaller(xs, seed=i)
        assert abs(r["CI"] - 99.9 * p) <= 8, (r, p)
        assert r["CI"] == pytest.approx(r["num_bootstraps"] / 10)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_city_change_confidence(spark, tables_root, table_set):
    folder = str(tables_root / table_set)
    rows = duckdb_rows(folder, reference_sql("cusum_path")).rows
    series = _series([(env, city, month, x) for env, city, month, x, _ in rows], 2)
    _check(climate.city_change_confidence(spark, folder).collect(), series, ["env", "city"])


def _band(ci):
    if ci is None or math.isnan(ci):
        return CONFIDENCE_DEFAULT
    for threshold, colour in CONFIDENCE_BANDS:
        if ci >= threshold:
            return colour
    return CONFIDENCE_DEFAULT


def test_map_tables_agree_with_one_set_of_confidences(spark, tables_root):
    folder = str(tables_root / "sf0.01")
    conf = {(r["env"], r["city"]): r["CI"] for r in climate.city_change_confidence(spark, folder).collect()}
    geo = {r["city"]: (r["latitude"], r["longitude"]) for r in climate.geocode_cities(spark, folder).collect()}
    both = {c for (e, c) in conf if e == "pm25"} & {c for (e, c) in conf if e == "temperature"}
    table = climate.climate_shift_end_to_end(spark, folder).collect()
    assert {r["City"] for r in table} == both
    for r in table:
        assert (r["Latitude"], r["Longitude"]) == geo[r["City"]]
        assert (r["PM25_CI"], r["Temp_CI"]) == (conf[("pm25", r["City"])], conf[("temperature", r["City"])])
        assert r["PM25_colour"] == _band(r["PM25_CI"]) and r["Temp_colour"] == _band(r["Temp_CI"])
    paired = {r["city"]: (r["PM25_CI"], r["Temp_CI"]) for r in climate.paired_confidence(spark, folder).collect()}
    assert paired == {c: (conf[("pm25", c)], conf[("temperature", c)]) for c in both}
    change = {(r["env"], r["city"]): r["diff"] for r in climate.average_change(spark, folder).collect()}
    bubbles = climate.change_bubble_table(spark, folder).collect()
    assert {(r["env"], r["city"]) for r in bubbles} == set(change)
    for r in bubbles:
        key = (r["env"], r["city"])
        assert r["change"] == change[key] and r["size"] == abs(change[key])
        assert r["direction_colour"] == ("orange" if change[key] > 0 else "midnightblue")
        assert r["confidence_colour"] == _band(conf.get(key))
        assert (r["Latitude"], r["Longitude"]) == geo.get(r["city"], (0.0, 0.0))
