"""Vehicles that came close to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE
from avlkit.functions.geo import EARTH_RADIUS_M, haversine
from avlkit.functions.localtime import local_date_of

# Cells are this many times as wide as the distance looked for: most reports touch one cell only.
CELL_WIDTHS = 4


def _touched(place: Column, reach: float) -> Column:
    """The cells, one or two, that lie within reach of a place."""
    width = CELL_WIDTHS * reach
    return F.sequence(F.floor((place - reach) / width), F.floor((place + reach) / width))


def vehicles_close_together(pings: DataFrame, max_m: float = 50, max_s: float = 30, zone: str = SERVICE_ZONE) -> DataFrame:
    """Per pair of vehicles and local date: how often two of their reports were close in place and time.

    Also the first report of any such pair, and the smallest distance. Reports are joined
    within cells of space and time. Space is cut in three dimensions around the Earth's
    centre, so cells have the same size everywhere and no edge at the date line or the
    poles. One side of the join goes to every cell within reach, the other to its own, so
    each pair of reports meets exactly once.
    """
    reports = pings.select("vehicle_id", "ts_us", "longitude", "latitude").dropna().distinct()
    lon, lat = F.radians("longitude"), F.radians("latitude")
    # A straight line is never longer than the way along the ground; a metre covers rounding.
    reach_m, reach_us = max_m + 1, max(round(max_s * 1_000_000), 1)
    axes = {
        "x": (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M, reach_m),
        "y": (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M, reach_m),
        "z": (F.sin(lat) * EARTH_RADIUS_M, reach_m),
        "t": (F.col("ts_us"), reach_us),
    }
    own = reports.withColumns({name: F.floor(place / (CELL_WIDTHS * reach)) for name, (place, reach) in axes.items()})
    near = reports.withColumns({name: _touched(place, reach) for name, (place, reach) in axes.items()})
    for name in axes:
        near = near.withColumn(name, F.explode(name))
    a = near.toDF("vehicle_a", "us_a", "lon_a", "lat_a", *axes)
    b = own.toDF("vehicle_b", "us_b", "lon_b", "lat_b", *axes)
    metres = haversine(F.col("lon_a"), F.col("lat_a"), F.col("lon_b"), F.col("lat_b"), EARTH_RADIUS_M)
    pairs = a.join(b, list(axes)).filter(
        (F.col("vehicle_a") < F.col("vehicle_b")) & (F.abs(F.col("us_a") - F.col("us_b")) <= max_s * 1_000_000) & (metres <= max_m))
    first = F.least("us_a", "us_b")
    return pairs.groupBy("vehicle_a", "vehicle_b", local_date_of(first, zone).alias("local_date")).agg(
        F.count(F.lit(1)).alias("contacts"), F.min(first).alias("first_us"), F.min(metres).alias("closest_m"))
