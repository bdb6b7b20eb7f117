"""Incidents behind the reports: reports near each other in place and time, joined into one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbansense.functions.expressions import haversine_m
from urbansense.operators import geo as G

# Reports of one incident are at most this far apart, in metres and in minutes.
NEAR_M = 300
NEAR_MINUTES = 30
# No two points of a grid cell this large, in degrees, are farther apart than NEAR_M.
CLOSE_CELL_DEG = 0.0019


def _minutes(time: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', {time})") / 60e6


def close_groups(reports: DataFrame) -> DataFrame:
    """Add ``group``: the first report id of a small cell and half hour, whose reports are all near each other.

    Thousands of reports of one spot so become one group before any two are compared. A report
    without a position is a group of its own.
    """
    located = G.has_position("latitude", "longitude")
    cell = [F.floor(F.col(c) / CLOSE_CELL_DEG).alias(f"_{c}") for c in ("latitude", "longitude")]
    alone = F.when(~located, F.col("traffic_report_id")).alias("_alone")
    keyed = reports.select("*", *cell, F.floor(_minutes("published_date") / NEAR_MINUTES).alias("_slot"), alone)
    keyed = keyed.withColumn("_cell", F.when(located, F.struct("_latitude", "_longitude", "_slot")))
    first = keyed.groupBy("_cell", "_alone").agg(F.min("traffic_report_id").alias("group"))
    same = keyed["_cell"].eqNullSafe(first["_cell"]) & keyed["_alone"].eqNullSafe(first["_alone"])
    return keyed.join(first, same).select(*(keyed[c] for c in reports.columns), "group")


def group_links(grouped: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of different groups with reports near each other; each pair once.

    Reports are compared with those of the grid cells around them and of the same or the next half hour.
    """
    spots = grouped.where(G.has_position("latitude", "longitude")).select("group", "published_date", "latitude", "longitude").distinct()
    spots = spots.withColumn("_slot", F.floor(_minutes("published_date") / NEAR_MINUTES))
    one = spots.select(F.col("group").alias("a"), F.col("published_date").alias("_time"), F.col("latitude").alias("lat0"), F.col("longitude").alias("lon0"), "_slot")
    one = G.cells_around(one, NEAR_M).withColumn("_slot", F.explode(F.array("_slot", F.col("_slot") + 1)))
    pairs = one.join(G.in_cells(spots), ["cy", "cx", "_slot"]).where(F.col("a") != F.col("group"))
    near = haversine_m(F.col("lat0"), F.col("lon0"), F.col("latitude"), F.col("longitude")) <= NEAR_M
    soon = F.abs(_minutes("published_date") - _minutes("_time")) <= NEAR_MINUTES
    return pairs.where(near & soon).select(F.greatest("a", "group").alias("a"), F.least("a", "group").alias("b")).distinct()


def drawn_together(links: DataFrame) -> DataFrame:
    """One step towards links ``(a, b)`` from every member of a connected set to its smallest one.

    Every member first hands its larger neighbours to its smallest one, then does the same with the smaller ones.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
