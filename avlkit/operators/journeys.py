"""Journeys: start and arrival times, run summaries, dwell, headways and stop sequences.

A *journey run* is the pings of one ``vehicle_journey_id`` on one service day
(``time_frame``); the id alone repeats on other days. Per-run orderings use windows
partitioned by the run key, whose size is bounded by one bus trip. Per-run reductions
(start, arrival, first line) are aggregates of structs, which combine inside each task
before shuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE
from avlkit.functions.geo import EARTH_RADIUS_KM, haversine
from avlkit.functions.localtime import ensure_local_time, in_local_window, local_hour_of
from avlkit.operators.ordered import hour_bucket
from avlkit.operators.stops import first_per_key
from avlkit.schema import PING_COLUMNS

RUN = ["vehicle_journey_id", "time_frame"]


def _known_run(pings: DataFrame) -> DataFrame:
    return pings.filter(F.col("vehicle_journey_id").isNotNull() & F.col("time_frame").isNotNull())


def journey_starts(pings: DataFrame) -> DataFrame:
    """First report time of every non-null journey id, across all dates."""
    return (
        pings.filter(F.col("vehicle_journey_id").isNotNull())
        .groupBy("vehicle_journey_id")
        .agg(F.min("ts_us").alias("start_us"))
    )


def line_day_pings(pings: DataFrame, line_id: str, date: dt.date,
                   zone: str = SERVICE_ZONE) -> DataFrame:
    """Pings of one line (exact text) on one local date; line and a ``ts_us`` range are pushed to the scan."""
    pre = pings.filter((F.col("line_id") == F.lit(line_id)) & in_local_window(date, None, zone))
    return ensure_local_time(pre, zone).filter(F.col("local_date") == F.lit(date))


def journey_time_to_stop(pings: DataFrame, line_id: str, date: dt.date, stop_id: int,
                         zone: str = SERVICE_ZONE) -> DataFrame:
    """Per journey of a line on a date: minutes from its first ping to its first arrival at a stop.

    One aggregate gives both the start and the arrival, so the plan needs no join.
    Journeys that never arrive, and null journey ids, have no row.
    """
    arrived = (F.col("at_stop") == 1) & (F.col("stop_id") == F.lit(stop_id))
    return (
        line_day_pings(pings, line_id, date, zone)
        .filter(F.col("vehicle_journey_id").isNotNull())
        .groupBy("vehicle_journey_id")
        .agg(F.min("ts_us").alias("start_us"),
             F.min(F.when(arrived, F.col("ts_us"))).alias("arrival_us"))
        .filter(F.col("arrival_us").isNotNull())
        .withColumn("minutes", (F.col("arrival_us") - F.col("start_us")) / F.lit(60_000_000.0))
    )


def time_to_stop_message(stop_id: Column, line_id: Column, date: Column, avg_minutes: Column) -> Column:
    """The one-line reply: stop, line, date and mean minutes to six decimals; null without minutes."""
    text = F.format_string("Time to bus stop %d for line %s, at date %s: %.6f minutes",
                           stop_id, line_id, F.date_format(date, "yyyy-MM-dd"), avg_minutes)
    return F.when(avg_minutes.isNotNull(), text)


def time_to_stop(pings: DataFrame, line_id: str, date: dt.date, stop_id: int,
                 zone: str = SERVICE_ZONE) -> DataFrame:
    """One row: mean minutes from journey start to first arrival at a stop, over the line's journeys that date.

    Journeys weigh equally and directions mix. With no arriving journey the row still
    exists, with null minutes, ``journeys = 0`` and a null message.
    """
    per_journey = journey_time_to_stop(pings, line_id, date, stop_id, zone)
    agg = per_journey.agg(F.avg("minutes").alias("avg_minutes"),
                          F.count("minutes").alias("journeys"))
    return agg.select(
        F.lit(line_id).alias("line_id"),
        F.lit(date).alias("local_date"),
        F.lit(stop_id).cast("int").alias("stop_id"),
        "avg_minutes",
        "journeys",
        time_to_stop_message(F.lit(stop_id), F.lit(line_id), F.lit(date),
                             F.col("avg_minutes")).alias("message"),
    )


def journey_summary(pings: DataFrame) -> DataFrame:
    """One row per journey run: time span, reports, stops visited, first and last known delay, lines.

    ``first_delay``/``last_delay`` come from the earliest and latest ping with a known
    delay; on equal times the larger delay wins.
    """
    known = F.col("delay").isNotNull()
    first = F.min(F.when(known, F.struct(F.col("ts_us"), (-F.col("delay")).alias("neg"))))
    last = F.max(F.when(known, F.struct(F.col("ts_us"), F.col("delay").alias("d"))))
    return (
        _known_run(pings)
        .groupBy(*RUN)
        .agg(
            F.min("ts_us").alias("start_us"),
            F.max("ts_us").alias("end_us"),
            F.count(F.lit(1)).alias("pings"),
            F.size(F.collect_set(F.when(F.col("at_stop") == 1, F.col("stop_id")))).cast("bigint")
            .alias("stops_visited"),
            first.alias("_first"),
            last.alias("_last"),
            F.sort_array(F.collect_set("line_id")).alias("lines"),
        )
        .select(
            *RUN, "start_us", "end_us",
            ((F.col("end_us") - F.col("start_us")) / F.lit(60_000_000.0)).alias("minutes"),
            "pings", "stops_visited",
            (-F.col("_first.neg")).cast("int").alias("first_delay"),
            F.col("_last.d").alias("last_delay"),
            "lines",
        )
    )


def run_lines(pings: DataFrame) -> DataFrame:
    """The line of each journey run: that of its earliest ping with a known line (ties: smallest)."""
    return first_per_key(
        _known_run(pings).filter(F.col("line_id").isNotNull()), RUN, ["ts_us", "line_id"], []
    ).select(*RUN, "line_id")


def run_line_directions(pings: DataFrame) -> DataFrame:
    """Line and direction of each run, from its earliest ping where both are known."""
    return first_per_key(
        _known_run(pings).filter(F.col("line_id").isNotNull() & F.col("direction").isNotNull()),
        RUN, ["ts_us", "line_id", "direction"], [],
    ).select(*RUN, "line_id", "direction")


def stop_dwell_times(pings: DataFrame) -> DataFrame:
    """How long each run stood at each stop: first and last at-stop report and seconds between."""
    return (
        _known_run(pings)
        .filter((F.col("at_stop") == 1) & F.col("stop_id").isNotNull())
        .groupBy(*RUN, "stop_id")
        .agg(F.min("ts_us").alias("arrive_us"), F.max("ts_us").alias("leave_us"),
             F.count_distinct("ts_us").alias("reports"))
        .select(*RUN, "stop_id", "arrive_us", "leave_us",
                ((F.col("leave_us") - F.col("arrive_us")) / F.lit(1_000_000.0)).alias("dwell_s"),
                "reports")
    )


def run_stop_rows(pings: DataFrame) -> DataFrame:
    """One row per (journey run, stop) from a single pass over the run's pings.

    ``first_us`` is the earliest report of the group (any stop status, null stop being
    a group of its own); ``arrive_us``/``leave_us``/``reports`` describe the at-stop
    reports (null where there are none); ``run_start_us``, ``run_line`` and
    ``run_direction`` are run-level values taken by a window over the run's rows, of
    which there is one per stop: the run's earliest report, the line of its earliest
    report with a known line, and line and direction of its earliest report with
    both known (ties: smallest).
    """
    at = (F.col("at_stop") == 1) & F.col("stop_id").isNotNull()
    known_line = F.col("line_id").isNotNull()
    rows = (
        _known_run(pings)
        .groupBy(*RUN, "stop_id")
        .agg(
            F.min("ts_us").alias("first_us"),
            F.min(F.when(at, F.col("ts_us"))).alias("arrive_us"),
            F.max(F.when(at, F.col("ts_us"))).alias("leave_us"),
            F.count_distinct(F.when(at, F.col("ts_us"))).alias("reports"),
            F.min(F.when(known_line, F.struct("ts_us", "line_id"))).alias("_line"),
            F.min(F.when(known_line & F.col("direction").isNotNull(),
                         F.struct("ts_us", "line_id", "direction"))).alias("_line_dir"),
        )
    )
    run = Window.partitionBy(*RUN)
    return rows.select(
        *RUN, "stop_id", "first_us", "arrive_us", "leave_us", "reports",
        F.min("first_us").over(run).alias("run_start_us"),
        F.min("_line").over(run)["line_id"].alias("run_line"),
        F.min("_line_dir").over(run)["line_id"].alias("run_dir_line"),
        F.min("_line_dir").over(run)["direction"].alias("run_direction"),
    )


def stop_headways(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Gaps between successive arrivals of a line's journeys at a stop on a local date.

    Arrivals are first reduced to one row per journey, so the ordering window holds one
    row per journey of the line that day at that stop.
    """
    arrivals = (
        ensure_local_time(
            pings.filter((F.col("at_stop") == 1) & F.col("line_id").isNotNull()
                         & F.col("vehicle_journey_id").isNotNull() & F.col("stop_id").isNotNull()),
            zone)
        .groupBy("line_id", "local_date", "stop_id", "vehicle_journey_id")
        .agg(F.min("ts_us").alias("arrival_us"))
    )
    w = Window.partitionBy("line_id", "local_date", "stop_id").orderBy("arrival_us",
                                                                       "vehicle_journey_id")
    return (
        arrivals.withColumns({"prev_journey_id": F.lag("vehicle_journey_id").over(w),
                              "prev_us": F.lag("arrival_us").over(w)})
        .filter(F.col("prev_us").isNotNull())
        .select("line_id", "local_date", "stop_id", "vehicle_journey_id", "arrival_us",
                "prev_journey_id",
                ((F.col("arrival_us") - F.col("prev_us")) / F.lit(1_000_000.0)).alias("headway_s"))
    )


def bus_bunching(pings: DataFrame, threshold: float = 60.0, zone: str = SERVICE_ZONE) -> DataFrame:
    """Arrivals that follow the previous bus of the same line at the stop within ``threshold`` seconds."""
    return (
        stop_headways(pings, zone)
        .filter(F.col("headway_s") <= F.lit(threshold))
        .select("line_id", "local_date", "stop_id", "vehicle_journey_id", "prev_journey_id",
                "headway_s")
    )


def segment_travel_times(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Seconds from leaving one stop to arriving at the next, per line, stop pair and local hour.

    Dwell times and the run's line come from one pass (``run_stop_rows``); runs without
    a known line are left out.
    """
    dwell = (
        run_stop_rows(pings)
        .filter(F.col("arrive_us").isNotNull() & F.col("run_line").isNotNull())
        .select(*RUN, "stop_id", "arrive_us", "leave_us", F.col("run_line").alias("line_id"))
    )
    w = Window.partitionBy(*RUN).orderBy("arrive_us", "stop_id")
    legs = (
        dwell.withColumns({"to_stop": F.lead("stop_id").over(w),
                           "next_arrive_us": F.lead("arrive_us").over(w)})
        .filter(F.col("to_stop").isNotNull())
        .select(
            "line_id",
            F.col("stop_id").alias("from_stop"),
            "to_stop",
            local_hour_of("leave_us", zone).alias("hour"),
            ((F.col("next_arrive_us") - F.col("leave_us")) / F.lit(1_000_000.0)).alias("seconds"),
        )
    )
    return legs.groupBy("line_id", "from_stop", "to_stop", "hour").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("seconds").alias("mean_s"),
        F.min("seconds").alias("min_s"),
        F.max("seconds").alias("max_s"),
    )


def journey_stop_sequence(pings: DataFrame) -> DataFrame:
    """The stops each run visited, in order of first arrival (ties by stop id), each once."""
    dwell = stop_dwell_times(pings)
    seq = dwell.groupBy(*RUN).agg(
        F.sort_array(F.collect_list(F.struct("arrive_us", "stop_id"))).alias("_s")
    )
    return seq.select(
        *RUN,
        F.transform("_s", lambda s: s["stop_id"]).alias("stops"),
        F.size("_s").alias("n_stops"),
    )


def line_route_order(pings: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Canonical ordered stop list of each line and direction, inferred from its runs.

    Stop sequences and each run's line and direction come from one pass over the pings
    (``run_stop_rows``). Each run's stop sequence gives every stop a relative position in [0, 1]. A stop
    belongs to the route when it appears in at least ``min_share`` of the runs of the
    line and direction; the route orders these stops by their median relative
    position (ties by stop id). ``runs`` is the number of runs behind the answer.
    """
    visits = run_stop_rows(pings).filter(F.col("arrive_us").isNotNull() & F.col("run_dir_line").isNotNull())
    seqs = visits.groupBy(*RUN, F.col("run_dir_line").alias("line_id"), F.col("run_direction").alias("direction")).agg(
        F.sort_array(F.collect_list(F.struct("arrive_us", "stop_id"))).alias("_s")
    ).select(*RUN, "line_id", "direction",
             F.transform("_s", lambda v: v["stop_id"]).alias("stops"), F.size("_s").alias("n_stops"))
    positions = seqs.select(
        "line_id", "direction", *RUN, F.posexplode("stops").alias("pos", "stop_id"), "n_stops"
    ).withColumn(
        "rel", F.when(F.col("n_stops") > 1, F.col("pos") / (F.col("n_stops") - 1)).otherwise(0.0)
    )
    runs = seqs.groupBy("line_id", "direction").agg(F.count(F.lit(1)).alias("runs"))
    per_stop = (
        positions.groupBy("line_id", "direction", "stop_id")
        .agg(F.count(F.lit(1)).alias("seen"), F.percentile_approx("rel", 0.5, 10_000).alias("med"))
        .join(runs, ["line_id", "direction"])
        .filter(F.col("seen") >= F.lit(min_share) * F.col("runs"))
    )
    route = per_stop.groupBy("line_id", "direction", "runs").agg(
        F.sort_array(F.collect_list(F.struct("med", "stop_id"))).alias("_r")
    )
    return route.select(
        "line_id", "direction",
        F.transform("_r", lambda s: s["stop_id"]).alias("stops"),
        F.size("_r").alias("n_stops"),
        "runs",
    )


def midnight_crossing_journeys(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Runs with reports on a local date other than their service day."""
    other = F.col("local_date") != F.col("time_frame")
    first_line = F.min(F.when(F.col("line_id").isNotNull(), F.struct("ts_us", "line_id")))
    return (
        ensure_local_time(_known_run(pings), zone)
        .groupBy(*RUN)
        .agg(
            first_line.alias("_l"),
            F.count(F.lit(1)).alias("pings_total"),
            F.count_if(other).alias("pings_other_date"),
            F.max("local_date").alias("last_local_date"),
        )
        .filter(F.col("pings_other_date") > 0)
        .select(*RUN, F.col("_l.line_id").alias("line_id"), "pings_total", "pings_other_date",
                "last_local_date")
    )


def congestion_episodes(pings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive congested reports within each journey run.

    Reports of a run are ordered by time, then longitude and latitude (nulls last),
    with the remaining columns only breaking ties. Whole reports are shuffled once, to the
    hours of their runs, where they shrink to stretches of reports that are all congested
    or all not. Stretches that meet at an hour's end are joined afterwards.
    """
    hour = [*RUN, "_hour"]
    known = _known_run(pings).filter(F.col("congestion").isNotNull()).select(*PING_COLUMNS, hour_bucket().alias("_hour"))
    rows = known.repartition(*hour).distinct()
    first = ["ts_us", "longitude", "latitude"]
    order = [F.col(c).asc_nulls_last() for c in first + [c for c in PING_COLUMNS if c not in first + RUN]]
    in_hour = Window.partitionBy(*hour).orderBy(*order)
    congested = F.col("congestion") == 1
    turned = rows.withColumn("_turn", F.coalesce((F.lag("congestion").over(in_hour) == 1) != congested, F.lit(True)))
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (
        turned.withColumn("_stretch", F.count_if("_turn").over(so_far))
        .groupBy(*hour, "_stretch")
        .agg(F.max(congested).alias("_congested"), F.min("ts_us").alias("start_us"), F.max("ts_us").alias("end_us"),
             F.count(F.lit(1)).alias("reports"), F.max(F.when(F.col("_turn"), F.col("stop_id"))).alias("_stop"))
    )
    in_run = Window.partitionBy(*RUN).orderBy("_hour", "_stretch")
    begun = stretches.withColumn("_begins", F.col("_congested") & ~F.coalesce(F.lag("_congested").over(in_run), F.lit(False)))
    return (
        begun.withColumn("episode", F.count_if("_begins").over(in_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
        .filter("_congested")
        .groupBy(*RUN, "episode")
        .agg(F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.sum("reports").alias("reports"),
             F.max(F.when(F.col("_begins"), F.col("_stop"))).alias("start_stop"))
    )


def delay_growth_per_line(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Delay gained from first to last report of runs, per line and local start hour.

    One aggregate per run gives its start, its first and last known delay (ties on
    time: the larger delay) and its line (earliest report with a known line; ties:
    smallest), so the pings are read once.
    """
    known = F.col("delay").isNotNull()
    runs = (
        _known_run(pings)
        .groupBy(*RUN)
        .agg(
            F.min("ts_us").alias("start_us"),
            F.min(F.when(known, F.struct(F.col("ts_us"), (-F.col("delay")).alias("neg")))).alias("_first"),
            F.max(F.when(known, F.struct(F.col("ts_us"), F.col("delay").alias("d")))).alias("_last"),
            F.min(F.when(F.col("line_id").isNotNull(), F.struct("ts_us", "line_id"))).alias("_line"),
        )
        .filter(F.col("_first").isNotNull() & F.col("_line").isNotNull())
        .select(F.col("_line.line_id").alias("line_id"),
                local_hour_of("start_us", zone).alias("hour"),
                (F.col("_last.d") + F.col("_first.neg")).alias("gain"))
    )
    return runs.groupBy("line_id", "hour").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("gain").alias("mean_gain"),
        F.max("gain").alias("max_gain"),
    )


def stop_dwell_outliers(pings: DataFrame, z: float = 3.0) -> DataFrame:
    """Runs that stood at a stop much longer than runs usually do there.

    Per stop: mean and population standard deviation of ``dwell_s`` over its runs
    (stops without any spread have no outliers). One row per
    (run, stop) whose dwell is more than ``z`` deviations above the stop's mean.
    """
    dwell = stop_dwell_times(pings)
    stats = (
        dwell.groupBy("stop_id")
        .agg(F.avg("dwell_s").alias("mean_s"), F.stddev_pop("dwell_s").alias("sd_s"))
        .filter(F.col("sd_s") > 0)
    )
    score = (F.col("dwell_s") - F.col("mean_s")) / F.col("sd_s")
    return (
        dwell.join(stats, "stop_id")
        .withColumn("score", score)
        .filter(F.col("score") > F.lit(z))
        .select(*RUN, "stop_id", "arrive_us", "dwell_s", "mean_s", "sd_s", "score")
    )


def segment_speed_by_hour(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Mean speed between consecutive stop visits of runs, per line, stop pair and local hour.

    A leg runs from the last at-stop report at one stop to the first at-stop report at
    the next stop of the same run (stops ordered by arrival); its distance is the
    haversine distance between those two positions and its time the gap between them.
    Legs without positions or with no elapsed time are left out. ``hour`` is the local
    hour of leaving. Visits and the run's line come from one aggregate per (run, stop)
    over the run's pings, so the pings are read once.
    """
    positioned = ((F.col("at_stop") == 1) & F.col("stop_id").isNotNull()
                  & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    point = F.struct("ts_us", "longitude", "latitude")
    run = Window.partitionBy(*RUN)
    visits = (
        _known_run(pings)
        .groupBy(*RUN, "stop_id")
        .agg(F.min(F.when(positioned, point)).alias("_in"), F.max(F.when(positioned, point)).alias("_out"),
             F.min(F.when(F.col("line_id").isNotNull(), F.struct("ts_us", "line_id"))).alias("_line"))
        .withColumn("line_id", F.min("_line").over(run)["line_id"])
        .filter(F.col("_in").isNotNull() & F.col("line_id").isNotNull())
    )
    w = Window.partitionBy(*RUN).orderBy(F.col("_in.ts_us"), "stop_id")
    legs = visits.select(
        "line_id", F.col("stop_id").alias("from_stop"), F.lead("stop_id").over(w).alias("to_stop"),
        F.col("_out").alias("_from"), F.lead("_in").over(w).alias("_to"),
    ).filter(F.col("to_stop").isNotNull())
    seconds = (F.col("_to.ts_us") - F.col("_from.ts_us")) / F.lit(1_000_000.0)
    km = haversine(F.col("_from.longitude"), F.col("_from.latitude"),
                   F.col("_to.longitude"), F.col("_to.latitude"), EARTH_RADIUS_KM)
    return (
        legs.withColumns({"_s": seconds, "_km": km, "hour": local_hour_of(F.col("_from.ts_us"), zone)})
        .filter(F.col("_s") > 0)
        .groupBy("line_id", "from_stop", "to_stop", "hour")
        .agg(F.count(F.lit(1)).alias("legs"), F.avg("_km").alias("mean_km"),
             F.avg(F.col("_km") / F.col("_s") * F.lit(3600.0)).alias("mean_kmh"))
    )


def headway_regularity(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """How regular a line's service is at each stop: spread of headways against their mean.

    Per (line, stop) over all dates: headways (from ``stop_headways``), their mean and
    population standard deviation in seconds, and ``cv`` = deviation / mean; ``headways``
    tells how many there are behind it. A high ``cv`` means irregular
    service (bunching followed by long gaps).
    """
    return (
        stop_headways(pings, zone)
        .groupBy("line_id", "stop_id")
        .agg(F.count(F.lit(1)).alias("headways"), F.avg("headway_s").alias("mean_s"),
             F.stddev_pop("headway_s").alias("sd_s"))
        .withColumn("cv", F.when(F.col("mean_s") > 0, F.col("sd_s") / F.col("mean_s")))
    )


def delay_change_by_segment(pings: DataFrame) -> DataFrame:
    """Where lateness is gained: change of reported delay between consecutive stop visits.

    Per run and stop, the delay of the last at-stop report with a known delay (on
    leaving) and of the first (on arriving); stops of a run are ordered by that
    arrival. A leg's change is the arrival delay at the next stop minus the leaving
    delay at this one. One row per (line, from_stop, to_stop): legs, mean_change and
    max_change in seconds. The run's line is that of its earliest report with a known
    line; one aggregate per (run, stop) gives everything, so the pings are read once.
    """
    timed = (F.col("at_stop") == 1) & F.col("stop_id").isNotNull() & F.col("delay").isNotNull()
    run = Window.partitionBy(*RUN)
    visits = (
        _known_run(pings)
        .groupBy(*RUN, "stop_id")
        .agg(F.min(F.when(timed, F.struct(F.col("ts_us"), (-F.col("delay")).alias("neg")))).alias("_in"),
             F.max(F.when(timed, F.struct(F.col("ts_us"), F.col("delay").alias("d")))).alias("_out"),
             F.min(F.when(F.col("line_id").isNotNull(), F.struct("ts_us", "line_id"))).alias("_line"))
        .withColumn("line_id", F.min("_line").over(run)["line_id"])
        .filter(F.col("_in").isNotNull() & F.col("line_id").isNotNull())
    )
    w = Window.partitionBy(*RUN).orderBy(F.col("_in.ts_us"), "stop_id")
    legs = visits.select(
        "line_id", F.col("stop_id").alias("from_stop"), F.lead("stop_id").over(w).alias("to_stop"),
        F.col("_out.d").alias("_leave_delay"), (-F.lead("_in").over(w)["neg"]).alias("_arrive_delay"),
    ).filter(F.col("to_stop").isNotNull())
    change = F.col("_arrive_delay") - F.col("_leave_delay")
    return legs.groupBy("line_id", "from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("legs"), F.avg(change).alias("mean_change"), F.max(change).alias("max_change"))
