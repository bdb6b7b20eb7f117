"""CUSUM ranges and the permutation confidence against exact enumeration."""

import itertools
import math

import pytest

from urbansense.operators import changepoint as C


def cusum_range(xs):
    mean = sum(xs) / len(xs)
    s, path = 0.0, []
    for x in xs:
        s += x - mean
        path.append(s)
    return max(path) - min(path)


def exact_share(xs):
    """Share of all orderings whose range is strictly smaller, values compared on 6 decimals."""
    q = [round(x * 1_000_000) for x in xs]
    m, total = len(q), sum(q)

    def scaled(seq):
        p, lo, hi = 0, 0, 0
        for k, v in enumerate(seq, 1):
            p += v
            path = m * p - k * total
            lo, hi = min(lo, path), max(hi, path)
        return hi - lo

    r0 = scaled(q)
    perms = list(itertools.permutations(q))
    return sum(scaled(p) < r0 for p in perms) / len(perms)


SERIES = [
    ([5.0], 0.0),
    ([1.0, 9.0], 4.0),
    ([1.0, 2.0, 9.0], 5.0),
    ([4.0, 4.0, 4.0, 4.0], 0.0),
    ([1.0, 5.0, 1.0, 5.0], 2.0),
    ([1.0, 1.0, 5.0, 5.0], 4.0),
    ([10.0, 10.0, 10.0, 20.0, 20.0, 20.0], 15.0),
    ([10.0, 10.0, 10.0, 10.0, 20.0, 20.0, 20.0, 20.0], 20.0),
    ([0.1, 0.2, 0.3, 1.1, 1.2, 1.3, 1.25], None),
]


def _frame(spark, series_list):
    rows = [(f"s{i}", t, x) for i, xs in enumerate(series_list) for t, x in enumerate(xs)]
    return spark.createDataFrame(rows, "key string, t int, x double")


def test_ranges_and_confidence_bounds(spark):
    df = _frame(spark, [s for s, _ in SERIES])
    got = {r["key"]: r for r in C.change_confidence(df, ["key"], "t", "x").collect()}
    for i, (xs, s_diff) in enumerate(SERIES):
        r = got[f"s{i}"]
        assert r["m"] == len(xs)
        assert r["mean"] == pytest.approx(sum(xs) / len(xs))
        assert r["S_diff"] == pytest.approx(s_diff if s_diff is not None else cusum_range(xs), abs=1e-12)
        p = exact_share(xs)
        if p == 0:
            assert r["num_bootstraps"] == 0 and r["CI"] == 0.0
        assert abs(r["CI"] - 99.9 * p) <= 8, (xs, r["CI"], p)
        assert r["CI"] == pytest.approx(r["num_bootstraps"] / 10)


def test_known_shares():
    assert exact_share([1, 1, 5, 5]) == pytest.approx(1 / 3)
    assert exact_share([10, 10, 10, 20, 20, 20]) == pytest.approx(7 / 10)
    assert exact_share([10, 10, 10, 10, 20, 20, 20, 20]) == pytest.approx(31 / 35)


def test_path_ends_at_zero_and_matches_example(spark):
    df = _frame(spark, [[1.0, 2.0, 9.0]])
    path = [r["S"] for r in C.cusum_path(df, ["key"], "t", "x").orderBy("t").collect()]
    assert path == pytest.approx([-3.0, -5.0, 0.0], abs=1e-12)


def test_range_invariant_under_shift_reverse_rotate(spark):
    base = [3.0, 7.5, 1.25, 9.0, 4.0, 6.5]
    variants = [base, [x + 100 for x in base], base[::-1], base[2:] + base[:2]]
    df = _frame(spark, variants)
    ranges = sorted(r["S_diff"] for r in C.cusum_range(df, ["key"], "t", "x").collect())
    assert all(math.isclose(r, ranges[0], rel_tol=1e-12) for r in ranges)


def test_scaled_values_scale_the_range(spark):
    base = [3.0, 7.5, 1.25, 9.0]
    df = _frame(spark, [base, [2 * x for x in base]])
    got = {r["key"]: r["S_diff"] for r in C.cusum_range(df, ["key"], "t", "x").collect()}
    assert got["s1"] == pytest.approx(2 * got["s0"])


def test_result_does_not_depend_on_partitioning(spark):
    df = _frame(spark, [[float((i * 7 + j * 3) % 11) for j in range(15)] for i in range(12)])
    a = {r["key"]: r["num_bootstraps"] for r in C.change_confidence(df, ["key"], "t", "x").collect()}
    b = {r["key"]: r["num_bootstraps"] for r in C.change_confidence(df.repartition(5).sortWithinPartitions("x"), ["key"], "t", "x").collect()}
    assert a == b


def test_permuted_ranges_agree_with_count(spark):
    xs = [1.0, 4.0, 2.0, 8.0, 5.0, 7.0]
    df = _frame(spark, [xs])
    perm = C.permuted_ranges(df, ["key"], "t", "x").collect()
    assert len(perm) == C.PERMUTATIONS - 1
    conf = C.change_confidence(df, ["key"], "t", "x").first()
    below = sum(r["S_diff"] < round(conf["S_diff"], 6) - 1e-12 for r in perm)
    assert below == conf["num_bootstraps"]


def test_nulls_are_not_part_of_a_series(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 3, 9.0)], "key string, t int, x double")
    r = C.cusum_range(df, ["key"], "t", "x").first()
    assert (r["m"], r["S_diff"]) == (2, 4.0)
