"""Map-ready tables: geocoded cities, confidence bands and change bubbles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbansense.functions.expressions import confidence_colour, direction_colour


def geocode_cities(cities: DataFrame, places: DataFrame, city: str = "city") -> DataFrame:
    """One position per distinct city text; ``(0, 0)`` and ``geocoded = false`` on a miss.

    A city matches places with exactly its name (country ignored); the most
    prominent one (lowest ``rank``, then lowest ``place_id``) wins.
    """
    best = places.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min(F.struct("rank", "place_id", "latitude", "longitude")).alias("_best")
    )
    names = cities.select(F.col(city).alias("city")).where(F.col("city").isNotNull()).distinct()
    joined = names.join(best, names["city"] == best["name"], "left")
    hit = F.col("name").isNotNull()
    return joined.select(
        "city",
        F.when(hit, F.col("_best.latitude")).otherwise(F.lit(0.0)).alias("latitude"),
        F.when(hit, F.col("_best.longitude")).otherwise(F.lit(0.0)).alias("longitude"),
        hit.alias("geocoded"),
    )


def ungeocoded_cities(readings: DataFrame, places: DataFrame, city: str = "city") -> DataFrame:
    """City texts no place is named after, with how many rows carry each."""
    counts = readings.where(F.col(city).isNotNull()).groupBy(F.col(city).alias("city")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    names = places.select(F.col("name").alias("city")).where(F.col("city").isNotNull())
    return counts.join(names, "city", "left_anti")


def paired_confidence(confidence: DataFrame) -> DataFrame:
    """PM2.5 and temperature ``CI`` side by side for cities that have both."""
    env = F.col("env")
    return (
        confidence.where(env.isin("pm25", "temperature"))
        .groupBy("city")
        .agg(
            F.max(F.when(env == "pm25", F.col("CI"))).alias("PM25_CI"),
            F.max(F.when(env == "temperature", F.col("CI"))).alias("Temp_CI"),
            F.max(F.when(env == "pm25", F.lit(True))).alias("_has_pm25"),
            F.max(F.when(env == "temperature", F.lit(True))).alias("_has_temp"),
        )
        .where(F.col("_has_pm25") & F.col("_has_temp"))
        .select("city", "PM25_CI", "Temp_CI")
    )


def confidence_map_table(paired: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Position, both confidences and a colour band for each, per city."""
    joined = paired.join(geocoded.select("city", "latitude", "longitude"), "city", "left")
    return joined.select(
        F.col("city").alias("City"),
        F.coalesce("latitude", F.lit(0.0)).alias("Latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("Longitude"),
        "PM25_CI",
        confidence_colour("PM25_CI").alias("PM25_colour"),
        "Temp_CI",
        confidence_colour("Temp_CI").alias("Temp_colour"),
    )


def change_bubble_table(change: DataFrame, confidence: DataFrame, geocoded: DataFrame) -> DataFrame:
    """One bubble per ``(env, city)`` with a change: position, size, and both colours.

    ``size = |change|``; the direction colour follows the sign of the change and
    the confidence colour the band of that series' ``CI`` (lowest band when the
    series has none).
    """
    ch = change.where(F.col("env").isin("pm25", "temperature")).select("env", "city", F.col("diff").alias("change"))
    conf = confidence.select("env", "city", "CI")
    pos = geocoded.select("city", "latitude", "longitude")
    joined = ch.join(conf, ["env", "city"], "left").join(pos, "city", "left")
    return joined.select(
        "env",
        "city",
        F.coalesce("latitude", F.lit(0.0)).alias("Latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("Longitude"),
        "change",
        F.abs("change").alias("size"),
        direction_colour("change").alias("direction_colour"),
        confidence_colour("CI").alias("confidence_colour"),
    )
