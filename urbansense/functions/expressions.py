"""Column expressions shared by the operators.

All are built from native Spark functions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for every surface distance, in metres.
EARTH_RADIUS_M = 6_371_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def product_if_both(a: Column | str, b: Column | str) -> Column:
    """``a * b`` where both are non-NULL, else NULL (so a sum skips the row)."""
    a, b = _col(a), _col(b)
    return F.when(a.isNotNull() & b.isNotNull(), a * b)


def month_key(ts: Column | str) -> Column:
    """Calendar month of a date or wall-clock timestamp, as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_index(month: Column | str) -> Column:
    """Months since year 0 of a ``yyyy-MM`` text, so that consecutive months differ by 1."""
    m = _col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    ``a`` is clamped to 1 so rounding near antipodes cannot leave ``sqrt(1 - a)``
    without a real root; NULL inputs give NULL.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.sin(dlat / 2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlon / 2) ** 2
    a = F.least(a, F.lit(1.0))
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def wrap_degrees(d: Column) -> Column:
    """Longitude difference folded into [-180, 180)."""
    return F.pmod(d + 180.0, F.lit(360.0)) - 180.0


def parse_speed_tag(tag: Column | str) -> Column:
    """Number written before the first space of a speed tag, as an int.

    ``'35 mph'`` gives 35, ``'45'`` 45, ``'30 mph;40 mph'`` 30 and ``'50 km/h'`` 50
    (no unit conversion). Text that is empty or not all decimal digits, such as
    ``'none'`` or ``'35mph'``, gives NULL.
    """
    head = F.substring_index(_col(tag), " ", 1)
    return F.when(head.rlike("^[0-9]+$"), head.try_cast("int"))


# Colour bands of a confidence percentage, highest threshold first.
CONFIDENCE_BANDS = (
    (95.0, "orange"),
    (90.0, "gold"),
    (85.0, "midnightblue"),
    (80.0, "deepskyblue"),
    (50.0, "lightskyblue"),
)
# Colour of a confidence below every band, missing or not a number.
CONFIDENCE_DEFAULT = "azure"


def confidence_colour(ci: Column | str) -> Column:
    """Map colour of a confidence percentage; NULL and NaN get the lowest band."""
    ci = _col(ci)
    expr = F.when(ci.isNull() | F.isnan(ci), F.lit(CONFIDENCE_DEFAULT))
    for threshold, colour in CONFIDENCE_BANDS:
        expr = expr.when(ci >= threshold, F.lit(colour))
    return expr.otherwise(F.lit(CONFIDENCE_DEFAULT))


# Bubble colours of a change: rising, and falling or flat.
RISING_COLOUR = "orange"
FALLING_COLOUR = "midnightblue"


def direction_colour(diff: Column | str) -> Column:
    """``orange`` for a positive change, ``midnightblue`` otherwise (NULL and NaN included)."""
    d = _col(diff)
    return F.when(d.isNotNull() & ~F.isnan(d) & (d > 0), F.lit(RISING_COLOUR)).otherwise(F.lit(FALLING_COLOUR))


def metres_to_lat_degrees(metres: float) -> float:
    """Latitude span, in degrees, of a north-south distance in metres."""
    return math.degrees(metres / EARTH_RADIUS_M)
