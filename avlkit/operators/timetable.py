"""Service against the timetable: what was planned, what ran, and how late it came."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE, shared_dir
from avlkit.functions.localtime import local_hour_of
from avlkit.operators.journeys import stop_dwell_times

PLANNED_RUN = ["service_date", "vehicle_journey_id"]


def schedule_adherence(timetable: DataFrame, pings: DataFrame) -> DataFrame:
    """Each planned stop with the run's first report at it and the seconds behind plan, both null without one."""
    arrivals = (
        pings.filter("at_stop = 1")
        .groupBy(F.col("time_frame").alias("service_date"), "vehicle_journey_id", "stop_id")
        .agg(F.min("ts_us").alias("_us"))
    )
    late = (F.col("_us") - F.unix_micros("scheduled_at")) / F.lit(1_000_000.0)
    return timetable.join(arrivals, [*PLANNED_RUN, "stop_id"], "left").select(
        *timetable.columns, F.timestamp_micros("_us").alias("arrived_at"), late.alias("deviation_s")
    )


def service_delivered(timetable: DataFrame, pings: DataFrame) -> DataFrame:
    """Planned and operated runs per line and service date, with the runs that were missed."""
    planned = timetable.select("line_id", *PLANNED_RUN).distinct()
    ran = pings.select(F.col("time_frame").alias("service_date"), "vehicle_journey_id").distinct().withColumn("_ran", F.lit(True))
    missed = F.when(F.col("_ran").isNull(), F.col("vehicle_journey_id"))
    return (
        planned.join(ran, PLANNED_RUN, "left")
        .groupBy("line_id", "service_date")
        .agg(F.count("vehicle_journey_id").alias("planned_runs"), F.count("_ran").alias("operated_runs"),
             F.array_sort(F.collect_list(missed)).alias("missed"))
        .select("line_id", "service_date", "planned_runs", "operated_runs",
                (F.col("operated_runs") / F.col("planned_runs")).alias("share"), "missed")
    )


def dwell_by_hour(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Visits and their median dwell per stop and local hour of arrival, over all dates."""
    visits = stop_dwell_times(pings).withColumn("local_hour", local_hour_of("arrive_us", zone))
    return visits.groupBy("stop_id", "local_hour").agg(
        F.count(F.lit(1)).alias("visits"), F.median("dwell_s").alias("median_dwell_s")
    )


def _mean_wait(gap: str) -> Column:
    """Mean wait of passengers who come at random: longer gaps catch more of them."""
    return F.when(F.sum(gap) > 0, F.sum(F.col(gap) * F.col(gap)) / (2 * F.sum(gap)))


def excess_waiting_time(timetable: DataFrame, pings: DataFrame) -> DataFrame:
    """Planned, actual and excess mean wait in seconds per line, direction and stop.

    Gaps lie between neighbouring buses of one service date. A wait without any gap is null.
    """
    stop = ["line_id", "direction", "stop_id"]

    def gap(time: str) -> Column:
        micros = F.unix_micros(time)
        return (micros - F.lag(micros).over(Window.partitionBy(*stop, "service_date").orderBy(time))) / F.lit(1_000_000.0)

    gaps = schedule_adherence(timetable, pings).withColumns({"_planned": gap("scheduled_at"), "_actual": gap("arrived_at")})
    waits = gaps.groupBy(*stop).agg(_mean_wait("_planned").alias("planned_wait_s"), _mean_wait("_actual").alias("actual_wait_s"))
    return waits.withColumn("excess_wait_s", F.col("actual_wait_s") - F.col("planned_wait_s"))


def earliest_arrivals(timetable: DataFrame, origin: int, depart_at: dt.datetime, zone: str = SERVICE_ZONE) -> DataFrame:
    """The earliest planned arrival at every stop within reach of origin that day, and the fewest rides for it.

    Each round adds one ride: a run can be boarded where the passenger is in time for it, and
    left at any later stop. It ends when a round brings no earlier arrival. Changes take
    no time and happen at one stop. depart_at is an instant, with its time zone.
    """
    spark = timetable.sparkSession
    shared_dir(spark)
    leave = F.timestamp_micros(F.lit(round(depart_at.timestamp() * 1_000_000)))
    day = depart_at.astimezone(ZoneInfo(zone)).date()
    stops = timetable.where(F.col("service_date") == F.lit(day)).select("vehicle_journey_id", "stop_seq", "stop_id", "scheduled_at")
    stops = stops.distinct().checkpoint()
    reached = spark.range(1).select(F.lit(origin).cast("int").alias("stop_id"), leave.alias("arrive_at"), F.lit(0).alias("rides"))
    before = Window.partitionBy("vehicle_journey_id").orderBy("stop_seq").rangeBetween(Window.unboundedPreceding, -1)
    rides, earlier = 0, True
    while earlier:
        rides += 1
        boarded = F.min(F.when(F.col("arrive_at") <= F.col("scheduled_at"), F.col("scheduled_at"))).over(before)
        left = stops.join(reached, "stop_id", "left").withColumn("_boarded", boarded).where("_boarded <= scheduled_at")
        arrivals = left.select("stop_id", F.col("scheduled_at").alias("arrive_at"), F.lit(rides).alias("rides"))
        best = F.min(F.struct("arrive_at", "rides")).alias("best")
        reached = reached.unionByName(arrivals).groupBy("stop_id").agg(best).select("stop_id", "best.*").checkpoint()
        earlier = not reached.where(F.col("rides") == rides).isEmpty()
    return reached


def fleet_needed(timetable: DataFrame) -> DataFrame:
    """Per service date and terminal: starting and ending runs, and the fewest buses that must stand there at first.

    A bus can take any run from the stop where its last one ended strictly earlier. So a
    stop needs as many buses as its starts ever exceed its earlier ends. Runs are counted by
    time first, so a busy terminal has no more rows than the day has planned times.
    """
    rows = F.struct("scheduled_at", "stop_seq", "stop_time_id", "stop_id")
    runs = timetable.groupBy(*PLANNED_RUN).agg(F.min(rows).alias("first"), F.max(rows).alias("last"))
    ends = F.array(F.struct("first.stop_id", "first.scheduled_at", F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                   F.struct("last.stop_id", "last.scheduled_at", F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    times = runs.select("service_date", F.explode(ends).alias("e")).groupBy("service_date", "e.stop_id", "e.scheduled_at").agg(
        F.sum("e.starts").alias("starts"), F.sum("e.ends").alias("ends"))
    day = Window.partitionBy("service_date", "stop_id").orderBy("scheduled_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    short = F.sum("starts").over(day) - (F.sum("ends").over(day) - F.col("ends"))
    return times.withColumn("short", short).groupBy("service_date", "stop_id").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends"), F.greatest(F.max("short"), F.lit(0)).alias("buses"))


def missed_connections(timetable: DataFrame, pings: DataFrame, max_wait_s: int = 600) -> DataFrame:
    """Per stop, line left and line joined: planned connections, those that can be judged, and those missed.

    From each planned arrival, the connection is the next planned bus of every other line and
    direction within max_wait_s. It is missed if that bus left before the feeder arrived. Last
    stops offer no connection and first stops bring no passengers. Rows are matched within
    spans of max_wait_s, so a busy stop is joined piece by piece.
    """
    stands = pings.filter("at_stop = 1").groupBy(F.col("time_frame").alias("service_date"), "vehicle_journey_id", "stop_id").agg(
        F.min("ts_us").alias("arrived_us"), F.max("ts_us").alias("left_us"))
    same = [c for c in timetable.columns if c != "stop_time_id"]
    run = Window.partitionBy(*PLANNED_RUN)
    rows = timetable.groupBy(*same).agg(F.min("stop_time_id").alias("stop_time_id")).withColumns(
        {"first": F.min("stop_seq").over(run), "last": F.max("stop_seq").over(run), "us": F.unix_micros("scheduled_at")})
    rows = rows.join(stands, [*PLANNED_RUN, "stop_id"], "left")
    span, wait = F.floor(F.col("us") / (max_wait_s * 1_000_000)), max_wait_s * 1_000_000
    feeders = rows.filter("stop_seq > first").select("stop_id", F.explode(F.array(span, span + 1)).alias("span"), F.col("stop_time_id").alias("feeder"),
                                                     F.col("line_id").alias("from_line"), F.col("us").alias("from_us"), F.col("arrived_us").alias("feeder_us"))
    others = rows.filter("stop_seq < last").select("stop_id", span.alias("span"), F.col("line_id").alias("to_line"), F.col("direction").alias("to_direction"), "us", "stop_time_id", "left_us")
    met = feeders.join(others, ["stop_id", "span"]).filter((F.col("from_line") != F.col("to_line")) & F.col("us").between(F.col("from_us"), F.col("from_us") + wait))
    to = ["stop_id", "from_line", "to_line", "to_direction"]
    following = met.groupBy(*to, "feeder").agg(F.min(F.struct("us", "stop_time_id", "left_us")).alias("next"), F.first("feeder_us").alias("feeder_us"))
    missed, judged = F.count_if(F.col("next.left_us") < F.col("feeder_us")), F.count(F.col("next.left_us") - F.col("feeder_us"))
    return following.groupBy(*to).agg(F.count(F.lit(1)).alias("planned"), judged.alias("judged"), missed.alias("missed")).withColumn(
        "missed_share", F.try_divide("missed", "judged"))


def steady_rise(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The values nearest to the weighted means, in sum of squares, that never fall."""
    blocks: list[list[float]] = []
    for mean, weight in zip(means, weights, strict=True):
        blocks.append([mean, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            mean, weight, size = blocks.pop()
            below = blocks[-1]
            below[0] = (below[0] * below[1] + mean * weight) / (below[1] + weight)
            below[1:] = below[1] + weight, below[2] + size
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def revise_timetable(timetable: DataFrame, pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Proposed seconds after midnight for each stop of each journey, from the arrivals of all service dates.

    Proposed times never fall along a journey, and come as near to all its arrivals as that
    allows. Stops without an arrival get no time.
    """
    date, zero = F.col("service_date"), F.lit(0)
    midnight = F.make_timestamp_ltz(F.year(date), F.month(date), F.day(date), zero, zero, zero, F.lit(zone))
    arrived = F.unix_micros("arrived_at") - F.unix_micros(midnight)
    arrivals = schedule_adherence(timetable, pings).select("vehicle_journey_id", "stop_seq", "service_date", "stop_id", arrived.alias("us")).distinct()
    stops = arrivals.groupBy("vehicle_journey_id", "stop_seq").agg(F.count("us").alias("arrivals"), (F.avg("us") / 1_000_000).alias("mean_s"))
    known = F.array_sort(F.collect_list(F.when(F.col("arrivals") > 0, F.struct("stop_seq", "mean_s", "arrivals"))))

    @F.pandas_udf("array<double>")
    def proposed(means: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series([steady_rise(*journey) for journey in zip(means, weights, strict=True)])

    journeys = stops.groupBy("vehicle_journey_id").agg(known.alias("known"))
    times = journeys.select("vehicle_journey_id", F.explode(F.arrays_zip(F.col("known.stop_seq").alias("seq"), proposed("known.mean_s", "known.arrivals").alias("s"))).alias("t"))
    times = times.select("vehicle_journey_id", F.col("t.seq").alias("stop_seq"), F.col("t.s").alias("proposed_s"))
    return stops.join(times, ["vehicle_journey_id", "stop_seq"], "left").select("vehicle_journey_id", "stop_seq", "arrivals", "proposed_s")
