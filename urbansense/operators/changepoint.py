"""CUSUM change detection with a permutation confidence.

For a series ``x_1..x_m`` with mean ``x̄``, the cumulative sum of deviations is
``S_k = Σ_{i≤k} (x_i − x̄)`` and its range ``S_diff = max S_k − min S_k``. A
shift in level makes the path wander far from zero; a series without one stays
close. The confidence that a shift happened is the share of random reorderings
of the same values whose range is strictly smaller than the observed one.

Each series is gathered into one row (a calendar series has a bounded number
of points), so the permutation test runs as native higher-order functions
inside that row: no Python, no per-permutation shuffle, and the work spreads
over as many tasks as there are series partitions.

Reorderings are reproducible: permutation ``i`` of a series sorts its values by
``xxhash64(seed, key hash, i, position)``, which does not depend on how the data
is partitioned. Ranges are compared in integer arithmetic on values quantised to
six decimals, so rotations and reversals, which leave the range unchanged, tie
exactly instead of by floating-point noise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Months of the study: January to October of 2019 and of 2020.
STUDY_MONTHS = tuple(f"{y}-{m:02d}" for y in (2019, 2020) for m in range(1, 11))
# The test draws PERMUTATIONS - 1 reorderings and reports 100 * count / PERMUTATIONS.
PERMUTATIONS = 1000
SEED = 42
# Values are compared on six decimals.
QUANTUM = 1_000_000


def cusum_path(series: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Add ``S``, the running sum of deviations from the series mean, to each point.

    Points with a NULL value are not part of a series and are dropped.
    """
    pts = series.where(F.col(value).isNotNull())
    whole = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pts.withColumn("_mean", F.avg(value).over(whole)).withColumn(
        "S", F.sum(F.col(value) - F.col("_mean")).over(running)
    ).drop("_mean")


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def _series_rows(series: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """One row per series: keys, ``m``, ``mean`` and ``_xs``, the values in ``order``.

    NULL, NaN and infinite values are not part of a series. ``order`` must be
    unique within a series.
    """
    v = F.col(value)
    rows = (
        series.where(_finite(v))
        .groupBy(*keys)
        .agg(
            F.count(v).alias("m"),
            F.avg(v).alias("mean"),
            F.sort_array(F.collect_list(F.struct(F.col(order).alias("t"), v.alias("x")))).alias("_pts"),
        )
    )
    return rows.withColumn("_xs", F.transform("_pts", lambda p: p["x"])).drop("_pts")


def _range_double(xs: Column, mean: Column) -> Column:
    """Exact ``S_diff`` of ``xs`` in time order, in double arithmetic."""
    init = F.struct(
        F.lit(0.0).alias("s"), F.lit(float("-inf")).alias("mx"), F.lit(float("inf")).alias("mn")
    )

    def step(acc, x):
        s = acc["s"] + (x - mean)
        return F.struct(s.alias("s"), F.greatest(acc["mx"], s).alias("mx"), F.least(acc["mn"], s).alias("mn"))

    return F.aggregate(xs, init, step, lambda acc: acc["mx"] - acc["mn"])


def _range_scaled(xq: Column, m: Column, total: Column) -> Column:
    """Range of ``m * prefix_k − k * total`` over k: ``m * QUANTUM * S_diff`` as an exact integer.

    The path ends at 0 (k = m), so starting the running max and min at 0 does
    not change them.
    """
    zero = F.lit(0).cast("bigint")
    init = F.struct(zero.alias("p"), zero.alias("k"), zero.alias("mx"), zero.alias("mn"))

    def step(acc, v):
        p = acc["p"] + v
        k = acc["k"] + 1
        path = m * p - k * total
        return F.struct(
            p.alias("p"), k.alias("k"), F.greatest(acc["mx"], path).alias("mx"), F.least(acc["mn"], path).alias("mn")
        )

    return F.aggregate(xq, init, step, lambda acc: acc["mx"] - acc["mn"])


def _spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition the series points by series over the session's shuffle partitions.

    The permutation test costs far more CPU per row than producing the row, and
    the series table is small in bytes, so adaptive execution would otherwise
    coalesce it into very few tasks. A repartition with an explicit count is
    left as it is, so the test runs on every core of the cluster; grouping the
    points into series afterwards reuses this partitioning without a shuffle.
    """
    spark = rows.sparkSession
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = spark.sparkContext.defaultParallelism
    return rows.repartition(max(n, 1), *keys)


def _with_quantised(rows: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    return (
        rows.withColumn("_xq", F.transform("_xs", lambda x: F.round(x * QUANTUM).cast("bigint")))
        .withColumn("_total", F.aggregate("_xq", F.lit(0).cast("bigint"), lambda a, v: a + v))
        .withColumn("_mq", F.col("m").cast("bigint"))
        .withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]))
    )


def _permuted(xq: Column, key: Column, i: Column, seed: int) -> Column:
    """Permutation ``i`` of ``xq``: values sorted by a hash of (seed, key, i, position)."""
    tagged = F.transform(
        xq, lambda v, j: F.struct(F.xxhash64(F.lit(seed), key, i, j).alias("h"), v.alias("v"))
    )
    return F.transform(F.array_sort(tagged), lambda s: s["v"])


def cusum_range(series: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Per series: ``m`` points, their ``mean`` and the CUSUM range ``S_diff``."""
    rows = _series_rows(series, keys, order, value)
    return rows.select(*keys, "m", "mean", _range_double(F.col("_xs"), F.col("mean")).alias("S_diff"))


def change_confidence(
    series: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    n: int = PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Per series: ``m``, ``mean``, ``S_diff``, ``num_bootstraps`` and ``CI``.

    ``num_bootstraps`` counts, among ``n − 1`` reorderings, those whose range is
    strictly smaller than the observed one; ``CI = 100 * num_bootstraps / n`` is a
    percentage (at most ``100 * (n − 1) / n``), not an interval. The test says
    whether the series shifted, not when.

    Each series is tested inside one row. It is meant for calendar series, whose
    length the calendar bounds (the study's have at most 20 months).
    """
    rows = _with_quantised(_series_rows(_spread(series, keys), keys, order, value), keys, seed)
    mq, total, key = F.col("_mq"), F.col("_total"), F.col("_key")
    observed = _range_scaled(F.col("_xq"), mq, total)
    rows = rows.withColumn("_r0", observed)
    r0 = F.col("_r0")
    count = F.aggregate(
        F.sequence(F.lit(1), F.lit(n - 1)),
        F.lit(0),
        lambda c, i: c + F.when(_range_scaled(_permuted(F.col("_xq"), key, i, seed), mq, total) < r0, 1).otherwise(0),
    )
    tested = rows.select(
        *keys,
        "m",
        "mean",
        _range_double(F.col("_xs"), F.col("mean")).alias("S_diff"),
        count.alias("num_bootstraps"),
    )
    return tested.withColumn("CI", F.col("num_bootstraps") * F.lit(100.0) / F.lit(n))


def permuted_ranges(
    series: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    n: int = PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """The null distribution: ``S_diff`` of each of the ``n − 1`` reorderings of every series.

    Uses the same reorderings as :func:`change_confidence`, so counting the rows
    whose ``S_diff`` is below the observed range gives its ``num_bootstraps``.
    """
    rows = _with_quantised(_series_rows(_spread(series, keys), keys, order, value), keys, seed)
    rows = rows.withColumn("permutation", F.explode(F.sequence(F.lit(1), F.lit(n - 1))))
    scaled = _range_scaled(_permuted(F.col("_xq"), F.col("_key"), F.col("permutation"), seed), F.col("_mq"), F.col("_total"))
    return rows.select(
        *keys,
        "permutation",
        (scaled / (F.col("_mq") * F.lit(QUANTUM))).alias("S_diff"),
    )


# Sums of deviations that differ by less than this share of ``m * max |value|`` count as equal.
LEVEL_TOLERANCE = 1e-9


def shift_dates(series: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Per series: when its level shifted, if at all, and the means before and after.

    The shift lies where the cumulative sum of deviations is farthest from zero,
    at the earliest such point if several are equally far. ``last_before`` and
    ``first_after`` are the points on both sides of it, ``mean_before`` and
    ``mean_after`` the means up to it and after it. All four are NULL for a series
    that never leaves its mean. Also returns ``m``, the number of points.
    """
    v = F.col(value)
    points = F.sort_array(F.collect_list(F.struct(F.col(order).alias("t"), v.alias("x"))))
    rows = series.where(_finite(v)).groupBy(*keys).agg(F.count(v).alias("m"), F.avg(v).alias("_mean"), points.alias("_pts"))
    rows = rows.withColumn("_xs", F.transform("_pts", lambda p: p["x"]))
    scale = F.array_max(F.transform("_xs", lambda x: F.abs(x)))
    # Series are short, so each sum starts afresh: a term for each pair of points.
    far = F.transform(
        F.sequence(F.lit(1), F.col("m").cast("int")),
        lambda k: F.abs(F.aggregate(F.slice("_xs", F.lit(1), k), F.lit(0.0), lambda s, x: s + (x - F.col("_mean")))),
    )
    rows = rows.withColumn("_far", far).withColumn("_equal", F.col("m") * scale * LEVEL_TOLERANCE)
    top = F.array_max("_far")
    at = F.array_position(F.transform("_far", lambda s: s >= top - F.col("_equal")), True).cast("int")
    rows = rows.withColumn("_at", F.when(top > F.col("_equal"), at))

    def mean(start: Column, length: Column) -> Column:
        return F.aggregate(F.slice("_xs", start, length), F.lit(0.0), lambda s, x: s + x) / length

    at, m = F.col("_at"), F.col("m").cast("int")
    return rows.select(
        *keys,
        "m",
        F.get("_pts", at - 1)["t"].alias("last_before"),
        F.get("_pts", at)["t"].alias("first_after"),
        F.when(at.isNotNull(), mean(F.lit(1), at)).alias("mean_before"),
        F.when(at < m, mean(at + 1, m - at)).alias("mean_after"),
    )
