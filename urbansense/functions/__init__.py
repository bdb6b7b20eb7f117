"""Native column expressions: ratios, month keys, distances, tags and colours."""

from urbansense.functions.expressions import (
    EARTH_RADIUS_M,
    confidence_colour,
    direction_colour,
    haversine_m,
    month_index,
    month_key,
    parse_speed_tag,
    product_if_both,
    ratio,
)

__all__ = [
    "EARTH_RADIUS_M",
    "confidence_colour",
    "direction_colour",
    "haversine_m",
    "month_index",
    "month_key",
    "parse_speed_tag",
    "product_if_both",
    "ratio",
]
