"""Stops: which lines serve them, activity at a stop, and stop visits inside a map box.

A *stop visit* is one at-stop ping per (vehicle_journey_id, stop_id), null being a key
value: the earliest report, then the lowest longitude, then latitude. It is computed
as ``min`` over a struct that starts with the ordering columns, a plain aggregate that
Spark combines inside each task before shuffling. A hot key (all null journey ids at a
busy stop) therefore shuffles one partial row per task instead of gathering its rows
into one window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE
from avlkit.functions.geo import EARTH_RADIUS_M, haversine, strictly_inside
from avlkit.functions.lines import normalised_line
from avlkit.functions.localtime import (
    ensure_local_time,
    in_local_window,
    local_date_of,
    local_hour_of,
)
from avlkit.operators.areas import journeys_count


def order_key(*cols: str, nulls_last: bool = True) -> list[Column]:
    """Struct fields that make ``min(struct(...))`` order by ``cols`` ascending, nulls last."""
    fields: list[Column] = []
    for c in cols:
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_{c}_null"))
        fields.append(F.col(c).alias(c))
    return fields


def first_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row first in ``order`` (ascending, nulls last), with ``payload``.

    Rows tied on every ordering column may contribute any of their payloads.
    """
    carried = [c for c in payload if c not in order and c not in keys]
    packed = F.struct(*order_key(*order), *[F.col(c).alias(c) for c in carried])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in order + carried])


def dedupe_by_key(pings: DataFrame, keys: list[str]) -> DataFrame:
    """One whole row per key (null is a key value): the earliest, then lowest longitude, latitude.

    Further ties are broken on the remaining columns, so the kept row is fully
    determined. Computed as a partial aggregate of structs, not a window.
    """
    order = ["ts_us", "longitude", "latitude"]
    rest = [c for c in pings.columns if c not in order and c not in keys]
    kept = first_per_key(pings, keys, order + rest, [])
    return kept.select(*pings.columns)


def _at_stop(pings: DataFrame) -> Column:
    return F.col("at_stop") == 1


def stops_per_line(pings: DataFrame) -> DataFrame:
    """Per line (exact text, null its own row), the ascending distinct stops it stood at."""
    return (
        pings.filter(_at_stop(pings) & F.col("stop_id").isNotNull())
        .groupBy("line_id")
        .agg(F.sort_array(F.collect_set("stop_id")).alias("stops"))
    )


def lines_per_stop(pings: DataFrame) -> DataFrame:
    """Per stop, the distinct line ids (exact text) seen standing at it, sorted as text."""
    return (
        pings.filter(_at_stop(pings) & F.col("stop_id").isNotNull() & F.col("line_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.sort_array(F.collect_set("line_id")).alias("lines"))
        .withColumn("n_lines", F.size("lines"))
    )


def line_stop_pairs(pings: DataFrame) -> DataFrame:
    """Distinct (line_id, stop_id) pairs of at-stop pings with a known line and stop.

    Its size is bounded by the route network, not by the number of pings.
    """
    return (
        pings.filter(_at_stop(pings) & F.col("stop_id").isNotNull() & F.col("line_id").isNotNull())
        .select("line_id", "stop_id")
        .distinct()
    )


def pings_at_stop(pings: DataFrame, date: dt.date, hour: int, stop_id: int,
                  zone: str = SERVICE_ZONE) -> DataFrame:
    """At-stop pings of one stop during one local hour of one date, with local time columns.

    The stop, at-stop flag and a padded ``ts_us`` range reach the Parquet scan as
    pushed filters; the exact local date and hour are checked after.
    """
    pre = pings.filter(
        _at_stop(pings) & (F.col("stop_id") == F.lit(stop_id)) & in_local_window(date, hour, zone)
    )
    return ensure_local_time(pre, zone).filter(
        (F.col("local_date") == F.lit(date)) & (F.col("local_hour") == F.lit(hour))
    )


def buses_at_stop(pings: DataFrame, date: dt.date, hour: int, stop_id: int,
                  zone: str = SERVICE_ZONE) -> DataFrame:
    """At-stop pings per line at one stop in one local hour, sorted by line as text, nulls first.

    No deduplication: a waiting bus counts at every report.
    """
    return (
        pings_at_stop(pings, date, hour, stop_id, zone)
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("pings"))
        .orderBy(F.col("line_id").asc_nulls_first())
    )


def pings_in_box(pings: DataFrame, *, min_lat: float, min_lon: float, max_lat: float,
                 max_lon: float) -> DataFrame:
    """At-stop pings strictly inside a box (edges excluded; an inverted box is empty)."""
    return pings.filter(
        _at_stop(pings)
        & strictly_inside(F.col("latitude"), F.col("longitude"),
                          min_lat=F.lit(float(min_lat)), min_lon=F.lit(float(min_lon)),
                          max_lat=F.lit(float(max_lat)), max_lon=F.lit(float(max_lon)))
    )


_VISIT_ORDER = ["ts_us", "longitude", "latitude"]


def first_visits(at_stop_pings: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per (vehicle_journey_id, stop_id): the earliest ping, then lowest longitude, latitude."""
    extra = payload or ["line_id"]
    return first_per_key(at_stop_pings, ["vehicle_journey_id", "stop_id"], _VISIT_ORDER, extra)


def stop_visits(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """The first at-stop ping of each journey id at each stop, with its local date and hour.

    The key has no date: a journey id seen again at the same stop on a later day is not
    a new visit. Local time is derived after the reduction, from the kept ping.
    """
    v = first_visits(pings.filter(_at_stop(pings)))
    return v.select(
        "vehicle_journey_id", "stop_id", "ts_us",
        local_date_of("ts_us", zone).alias("local_date"),
        local_hour_of("ts_us", zone).alias("local_hour"),
        "line_id", "longitude", "latitude",
    )


def _box_visits(pings: DataFrame, min_lat, min_lon, max_lat, max_lon) -> DataFrame:
    inside = pings_in_box(pings, min_lat=min_lat, min_lon=min_lon, max_lat=max_lat, max_lon=max_lon)
    return first_visits(inside)


def stop_visits_in_box(pings: DataFrame, *, min_lat: float, min_lon: float, max_lat: float,
                       max_lon: float, zone: str = SERVICE_ZONE) -> DataFrame:
    """Stop visits inside a box per local date and hour, sorted by both.

    The box filter comes before the one-visit-per-key reduction.
    """
    v = _box_visits(pings, min_lat, min_lon, max_lat, max_lon)
    return (
        v.groupBy(local_date_of("ts_us", zone).alias("local_date"),
                  local_hour_of("ts_us", zone).alias("local_hour"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy("local_date", "local_hour")
    )


def viewport_box(start_lat, start_lon, end_lat, end_lon) -> dict:
    """The box of a viewport from its north-west start and south-east end corners.

    Corners are taken as given; a viewport drawn the other way gives an inverted,
    empty box.
    """
    return {"min_lat": end_lat, "min_lon": start_lon, "max_lat": start_lat, "max_lon": end_lon}


def viewport_points(pings: DataFrame, *, start_lat: float, start_lon: float, end_lat: float,
                    end_lon: float) -> DataFrame:
    """Positions of the stop visits inside a map viewport; equal points of different visits stay separate."""
    box = viewport_box(start_lat, start_lon, end_lat, end_lon)
    return _box_visits(pings, **box).select("longitude", "latitude")


def busiest_stops_per_day(pings: DataFrame, k: int = 10, zone: str = SERVICE_ZONE) -> DataFrame:
    """The top ``k`` stops by distinct journeys on each local date; ties at the boundary kept.

    ``rank`` is 1 + the number of stops with more visits that day. The ranking window
    runs over the per-(date, stop) aggregate, whose size is bounded by the stop count.
    """
    visits = (
        ensure_local_time(
            pings.filter(_at_stop(pings) & F.col("stop_id").isNotNull()
                         & F.col("vehicle_journey_id").isNotNull()), zone)
        .groupBy("local_date", "stop_id")
        .agg(F.count_distinct("vehicle_journey_id").alias("visits"))
    )
    w = Window.partitionBy("local_date").orderBy(F.col("visits").desc())
    return (
        visits.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
    )


def stop_hour_delay(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Mean and largest delay of buses standing at each stop, per local hour."""
    return (
        ensure_local_time(
            pings.filter(_at_stop(pings) & F.col("stop_id").isNotNull()
                         & F.col("delay").isNotNull()), zone)
        .groupBy("stop_id", "local_hour")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
            journeys_count().alias("journeys"),
        )
    )


def approx_journeys_per_stop_day(pings: DataFrame, rsd: float = 0.02,
                                 zone: str = SERVICE_ZONE) -> DataFrame:
    """Estimated distinct journeys per stop and local date (HyperLogLog++, mergeable per task)."""
    return (
        ensure_local_time(
            pings.filter(_at_stop(pings) & F.col("stop_id").isNotNull()
                         & F.col("vehicle_journey_id").isNotNull()), zone)
        .groupBy("stop_id", "local_date")
        .agg(F.approx_count_distinct("vehicle_journey_id", rsd).alias("journeys_est"))
    )


def transfer_stops(pings: DataFrame, k: int = 3) -> DataFrame:
    """Stops served by at least ``k`` distinct lines, lines trimmed and upper-cased, '0' not counted."""
    norm = normalised_line("line_id")
    return (
        pings.filter(_at_stop(pings) & F.col("stop_id").isNotNull() & F.col("line_id").isNotNull())
        .select("stop_id", norm.alias("line"))
        .filter(F.col("line") != "0")
        .groupBy("stop_id")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
        .withColumn("n_lines", F.size("lines"))
        .filter(F.col("n_lines") >= k)
        .select("stop_id", "n_lines", "lines")
    )


def shared_stop_line_pairs(pings: DataFrame) -> DataFrame:
    """Pairs of lines serving common stops: how many, and their Jaccard similarity.

    This is the product of the line-stop incidence with itself, computed as a join of
    the distinct (line, stop) pairs on the stop. The pairs table is bounded by the
    route network, and each stop contributes only pairs of lines that really meet
    there.
    """
    pairs = line_stop_pairs(pings)
    a = pairs.select(F.col("line_id").alias("line_a"), "stop_id")
    b = pairs.select(F.col("line_id").alias("line_b"), "stop_id")
    shared = (
        a.join(b, "stop_id")
        .filter(F.col("line_a") < F.col("line_b"))
        .groupBy("line_a", "line_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sizes = pairs.groupBy("line_id").agg(F.count(F.lit(1)).alias("n"))
    sa = sizes.select(F.col("line_id").alias("line_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("line_id").alias("line_b"), F.col("n").alias("n_b"))
    return (
        shared.join(sa, "line_a").join(sb, "line_b")
        .select(
            "line_a", "line_b", "shared",
            (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"),
        )
    )


def stop_locations(pings: DataFrame) -> DataFrame:
    """Each stop's estimated position from distinct reports of buses standing at it.

    ``lon``/``lat`` are means; ``spread_m`` is the largest haversine distance (metres)
    from that mean to any of its reports; ``lines`` the sorted distinct known lines.
    """
    reports = pings.filter(
        _at_stop(pings) & F.col("stop_id").isNotNull()
        & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    ).distinct()
    centres = reports.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("longitude").alias("lon"),
        F.avg("latitude").alias("lat"),
        F.sort_array(F.collect_set("line_id")).alias("lines"),
    )
    spread = (
        reports.select("stop_id", "longitude", "latitude")
        .join(centres.select("stop_id", "lon", "lat"), "stop_id")
        .groupBy("stop_id")
        .agg(F.max(haversine(F.col("lon"), F.col("lat"), F.col("longitude"), F.col("latitude"),
                             EARTH_RADIUS_M)).alias("spread_m"))
    )
    return centres.join(spread, "stop_id").select("stop_id", "reports", "lon", "lat",
                                                  "spread_m", "lines")
