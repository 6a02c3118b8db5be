"""Traffic by area: the four quadrants around the centre of the pings' bounding box.

The centre is one global aggregate. It enters the per-ping predicate as a scalar
subquery, which Spark runs once and inlines as a literal: the ping table is not joined
to anything, and the four quadrants are one ``area`` column instead of four filtered
copies of the table. ``area`` has only four values, so no operator here partitions or
windows raw pings by it: aggregates key on area together with finer columns (date,
hour, journey), and the only windows run over the area-hour table, at most four
areas x dates x 24 rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlkit.config import BASELINE_CUTOFF, SERVICE_ZONE
from avlkit.functions.localtime import ensure_local_time

AREAS = ("Area 1", "Area 2", "Area 3", "Area 4")


def journeys_count(col: str = "vehicle_journey_id") -> Column:
    """Distinct journey ids, a null id counting as one journey.

    Wrapping the id in a struct makes a null id a non-null value that
    ``count(DISTINCT ...)`` counts once.
    """
    return F.count_distinct(F.struct(F.col(col)))


def geo_midpoint(pings: DataFrame) -> DataFrame:
    """One row: extremes of known longitude and latitude over all pings, and their centre.

    One aggregate, so one scan. The centre is ``(min + max) / 2`` in double precision;
    an outlier moves it. All columns are null when no position is known.
    """
    ext = pings.agg(
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
    )
    return ext.withColumns(
        {
            "mid_lon": (F.col("min_lon") + F.col("max_lon")) / 2,
            "mid_lat": (F.col("min_lat") + F.col("max_lat")) / 2,
        }
    )


def _area_expr(lat: Column, lon: Column, mid_lat: Column, mid_lon: Column) -> Column:
    return (
        F.when((lat > mid_lat) & (lon > mid_lon), "Area 1")
        .when((lat < mid_lat) & (lon < mid_lon), "Area 2")
        .when((lat > mid_lat) & (lon < mid_lon), "Area 3")
        .when((lat < mid_lat) & (lon > mid_lon), "Area 4")
    )


def with_area(pings: DataFrame, midpoint: DataFrame | None = None, *,
              mid_lon: float | None = None, mid_lat: float | None = None) -> DataFrame:
    """Add ``area`` to every ping (null on a midline or without a position).

    The centre comes from ``mid_lon``/``mid_lat`` when given (a streaming job must fix
    it from a prior batch), else from ``midpoint`` or from ``geo_midpoint(pings)``, as
    one scalar subquery.
    """
    if mid_lon is not None and mid_lat is not None:
        mlon, mlat = F.lit(float(mid_lon)), F.lit(float(mid_lat))
    else:
        mp = midpoint if midpoint is not None else geo_midpoint(pings)
        centre = mp.select(F.struct("mid_lon", "mid_lat").alias("c")).scalar()
        mlon, mlat = centre.getField("mid_lon"), centre.getField("mid_lat")
    return pings.withColumn("area", _area_expr(F.col("latitude"), F.col("longitude"), mlat, mlon))


def assign_area(pings: DataFrame, midpoint: DataFrame | None = None, *,
                mid_lon: float | None = None, mid_lat: float | None = None) -> DataFrame:
    """Label each ping with its quadrant and drop pings without one.

    'Area 1' north-east, 'Area 2' south-west, 'Area 3' north-west, 'Area 4' south-east.
    Comparisons are strict and exact, so pings on a midline or with a null coordinate
    are dropped. Repeated rows are kept.
    """
    return with_area(pings, midpoint, mid_lon=mid_lon, mid_lat=mid_lat).filter(
        F.col("area").isNotNull()
    )


def _area_pings(pings: DataFrame, zone: str) -> DataFrame:
    return assign_area(ensure_local_time(pings, zone))


def buses_per_area(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Distinct journeys per local date and quadrant, sorted by date then area.

    A journey counts in every quadrant it touches; a null journey id counts as one.
    """
    return (
        _area_pings(pings, zone)
        .groupBy("local_date", "area")
        .agg(journeys_count().alias("journeys"))
        .orderBy("local_date", "area")
    )


def area_traffic_by_date(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """The journeys-per-area report pivoted to one row per local date.

    ``area_1`` .. ``area_4`` are 0 where an area has no row; ``total`` counts distinct
    journeys over all areas that date, so it is at most the sum of the four. The pivot
    values are fixed, so Spark needs no extra pass to discover them.
    """
    ap = _area_pings(pings, zone)
    per_area = (
        ap.groupBy("local_date")
        .pivot("area", list(AREAS))
        .agg(journeys_count())
    )
    totals = ap.groupBy("local_date").agg(journeys_count().alias("total"))
    cols = {f"area_{i}": F.coalesce(F.col(f"`{a}`"), F.lit(0)).cast("bigint")
            for i, a in enumerate(AREAS, start=1)}
    return (
        per_area.withColumns(cols)
        .select("local_date", *cols.keys())
        .join(totals, "local_date")
        .orderBy("local_date")
    )


def area_hour_journeys(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Pings and congested pings per area, local date, local hour and journey id.

    Counting its rows gives distinct journeys per area-hour (a null id is one group,
    so it counts once); summing gives pings. The baseline and the evaluation period
    both read this one aggregate, so the ping table is scanned and shuffled once for
    both, and the shuffled rows are journey-hours rather than pings.
    """
    return (
        _area_pings(pings, zone)
        .groupBy("area", "local_date", "local_hour", "vehicle_journey_id")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_if(F.col("congestion") == 1).alias("congested_pings"),
        )
    )


def area_hours(pings: DataFrame, cutoff: dt.date = BASELINE_CUTOFF,
               zone: str = SERVICE_ZONE) -> DataFrame:
    """One row per (area, local date, hour) with the figures both periods need.

    ``journeys`` (distinct, null as one), ``pings`` and ``congested_pings`` per
    area-hour, plus ``baseline``, the mean journeys per area-hour before the cutoff, and
    ``evaluation_pings``, the area's pings from the cutoff on. The last two are window
    aggregates over this table, which holds at most 4 areas x dates x 24 hours rows
    however many pings there are; the pings are scanned and shuffled once.
    """
    before = F.col("local_date") < F.lit(cutoff)
    hours = (
        area_hour_journeys(pings, zone)
        .groupBy("area", "local_date", "local_hour")
        .agg(F.count(F.lit(1)).alias("journeys"), F.sum("pings").alias("pings"),
             F.sum("congested_pings").alias("congested_pings"))
    )
    everything = Window.partitionBy()
    per_area = Window.partitionBy("area")
    return hours.withColumns({
        "baseline": F.avg(F.when(before, F.col("journeys"))).over(everything),
        "evaluation_pings": F.sum(F.when(~before, F.col("pings"))).over(per_area),
    })


def hourly_area_traffic(pings: DataFrame, cutoff: dt.date = BASELINE_CUTOFF,
                        zone: str = SERVICE_ZONE) -> DataFrame:
    """Distinct journeys per area, local date and hour before the cutoff date.

    Hours without pings have no row, not a zero.
    """
    return (
        area_hour_journeys(pings, zone)
        .filter(F.col("local_date") < F.lit(cutoff))
        .groupBy("area", "local_date", "local_hour")
        .agg(F.count(F.lit(1)).alias("journeys"))
    )


def traffic_baseline(pings: DataFrame, cutoff: dt.date = BASELINE_CUTOFF,
                     zone: str = SERVICE_ZONE) -> DataFrame:
    """One row: mean journeys per area-hour in the baseline period, all areas together."""
    return hourly_area_traffic(pings, cutoff, zone).agg(F.avg("journeys").alias("avg_journeys"))


def _busy() -> Column:
    return F.col("evaluation_pings") > F.col("baseline")


def busy_areas(pings: DataFrame, cutoff: dt.date = BASELINE_CUTOFF,
               zone: str = SERVICE_ZONE) -> DataFrame:
    """Areas whose ping count from the cutoff on is above the baseline mean journeys per area-hour.

    The comparison mixes units (pings over the whole evaluation period against
    journeys per hour) on purpose. No rows when there is no baseline.
    """
    hours = area_hours(pings, cutoff, zone)
    return (
        hours.filter(_busy())
        .select("area", F.col("evaluation_pings").cast("bigint").alias("pings"))
        .distinct()
    )


def congested_buses(pings: DataFrame, cutoff: dt.date = BASELINE_CUTOFF,
                    zone: str = SERVICE_ZONE) -> DataFrame:
    """Congested pings per busy area, local date and hour from the cutoff on.

    One pass over the pings builds the area-hour table; the baseline and the busy-area
    gate are window aggregates over it, so no second scan and no join is needed.
    """
    hours = area_hours(pings, cutoff, zone)
    return (
        hours.filter((F.col("local_date") >= F.lit(cutoff)) & (F.col("congested_pings") > 0)
                     & _busy())
        .select("area", "local_date", "local_hour",
                F.col("congested_pings").cast("bigint").alias("congested_pings"))
    )


def congestion_grid_hourly(pings: DataFrame, cell: float = 0.01,
                           zone: str = SERVICE_ZONE) -> DataFrame:
    """Share of congested reports per map grid cell and local hour, for a heat map.

    ``cell_x = floor(longitude / cell)``, ``cell_y = floor(latitude / cell)``.
    """
    p = ensure_local_time(pings, zone).filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        & F.col("congestion").isNotNull()
    )
    return (
        p.groupBy(
            F.floor(F.col("longitude") / F.lit(cell)).cast("int").alias("cell_x"),
            F.floor(F.col("latitude") / F.lit(cell)).cast("int").alias("cell_y"),
            "local_hour",
        )
        .agg(F.count(F.lit(1)).alias("pings"),
             F.count_if(F.col("congestion") == 1).alias("congested"))
        .withColumn("share", F.col("congested") / F.col("pings"))
    )
