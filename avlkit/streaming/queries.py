"""Continuous versions of the stop, area, delay and ingest reports.

Every function takes a streaming DataFrame and returns a streaming DataFrame; the
caller picks the sink (see ``sinks``). Filters are the same expressions as in batch,
so a stream and a batch over the same pings agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE
from avlkit.functions.localtime import add_local_time
from avlkit.operators.areas import with_area
from avlkit.operators.stops import pings_in_box
from avlkit.schema import LOCAL_TIME_COLUMNS, PING_COLUMNS
from avlkit.sources.feed import clean_feed_records, parse_records, quarantine_reason

VISIT_KEY = ["vehicle_journey_id", "stop_id"]
VISIT_COLUMNS = ["vehicle_journey_id", "stop_id", "ts_us", "line_id", "longitude", "latitude",
                 "local_date", "local_hour"]


def _stop_hour_filter(stream: DataFrame, date: dt.date, hour: int, stop_id: int, zone: str) -> DataFrame:
    return add_local_time(stream, zone).filter(
        (F.col("at_stop") == 1) & (F.col("stop_id") == F.lit(stop_id))
        & (F.col("local_date") == F.lit(date)) & (F.col("local_hour") == F.lit(hour))
    )


def stream_buses_at_stop(stream: DataFrame, date: dt.date, hour: int, stop_id: int,
                         zone: str = SERVICE_ZONE) -> DataFrame:
    """Every arriving at-stop ping of one stop in one local hour, whole rows, no state."""
    return _stop_hour_filter(stream, date, hour, stop_id, zone).select(*PING_COLUMNS, *LOCAL_TIME_COLUMNS)


def live_line_counts_at_stop(stream: DataFrame, date: dt.date, hour: int, stop_id: int,
                             zone: str = SERVICE_ZONE) -> DataFrame:
    """Running count of at-stop pings per line at one stop in one local hour (complete mode)."""
    return (
        _stop_hour_filter(stream, date, hour, stop_id, zone)
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("pings"))
    )


def _box_stream(stream: DataFrame, box: dict, zone: str) -> DataFrame:
    return add_local_time(pings_in_box(stream, **box), zone)


def stream_stop_visits(stream: DataFrame, *, min_lat: float, min_lon: float, max_lat: float,
                       max_lon: float, zone: str = SERVICE_ZONE) -> DataFrame:
    """The first arriving at-stop ping per (journey, stop) inside a box; keys are remembered forever.

    The deduplication state lives in the checkpoint, so after a restart no key is
    emitted again. Null ids are key values.
    """
    box = {"min_lat": min_lat, "min_lon": min_lon, "max_lat": max_lat, "max_lon": max_lon}
    return _box_stream(stream, box, zone).dropDuplicates(VISIT_KEY).select(*VISIT_COLUMNS)


def stream_stop_visits_bounded(stream: DataFrame, *, min_lat: float, min_lon: float, max_lat: float,
                               max_lon: float, watermark: str = "1 minute",
                               zone: str = SERVICE_ZONE) -> DataFrame:
    """Stop visits inside a box with deduplication state that expires behind a watermark.

    Event time is the report instant. A key is forgotten once the watermark passes its
    first report plus ``watermark``; rows later than the watermark are dropped and an
    expired key may be emitted again. Memory stays bounded by the keys of one
    watermark's span.
    """
    box = {"min_lat": min_lat, "min_lon": min_lon, "max_lat": max_lat, "max_lon": max_lon}
    timed = _box_stream(stream, box, zone).withColumn("event_time", F.timestamp_micros("ts_us"))
    return (
        timed.withWatermark("event_time", watermark)
        .dropDuplicatesWithinWatermark(VISIT_KEY)
        .select(*VISIT_COLUMNS)
    )


def live_hourly_visits_in_box(stream: DataFrame, *, min_lat: float, min_lon: float, max_lat: float,
                              max_lon: float, zone: str = SERVICE_ZONE) -> DataFrame:
    """Running count of stop visits per local date and hour inside a box (complete mode)."""
    visits = stream_stop_visits(stream, min_lat=min_lat, min_lon=min_lon, max_lat=max_lat,
                                max_lon=max_lon, zone=zone)
    return visits.groupBy("local_date", "local_hour").agg(F.count(F.lit(1)).alias("visits"))


POSITION_COLUMNS = ["vehicle_id", "ts_us", "line_id", "vehicle_journey_id", "longitude", "latitude",
                    "delay", "congestion"]


def stream_vehicle_positions(stream: DataFrame) -> DataFrame:
    """Latest known position of each vehicle (update mode; one changed row per vehicle and trigger).

    The newest report wins by (ts_us, longitude, latitude), so a late report never
    replaces a newer one, and repeats change nothing.
    """
    known = stream.filter(F.col("vehicle_id").isNotNull() & F.col("longitude").isNotNull()
                          & F.col("latitude").isNotNull())
    latest = F.max(F.struct("ts_us", "longitude", "latitude", "line_id", "vehicle_journey_id",
                            "delay", "congestion"))
    return known.groupBy("vehicle_id").agg(latest.alias("_p")).select(
        "vehicle_id", *[F.col(f"_p.{c}").alias(c) for c in POSITION_COLUMNS[1:]]
    )


def stream_congestion_windows(stream: DataFrame, mid_lon: float, mid_lat: float,
                              window: str = "15 minutes") -> DataFrame:
    """Pings and congested pings per area and 15-minute event-time window (update mode).

    Windows are aligned to the hour on the report instant. No watermark is set, so no
    row is ever dropped as late; the state holds one row per (area, window).
    """
    areas = with_area(stream, mid_lon=mid_lon, mid_lat=mid_lat).filter(F.col("area").isNotNull())
    return (
        areas.groupBy("area", F.window(F.timestamp_micros("ts_us"), window).alias("w"))
        .agg(F.count(F.lit(1)).alias("pings"),
             F.count_if(F.col("congestion") == 1).alias("congested"))
        .select("area", F.col("w.start").alias("window_start"), "pings", "congested")
    )


def stream_line_day_delay(stream: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Running mean delay and ping count per line and local date (update mode)."""
    return (
        add_local_time(stream, zone)
        .groupBy("line_id", "local_date")
        .agg(F.avg("delay").alias("avg_delay"), F.count(F.lit(1)).alias("pings"))
    )


def feed_stream_records(lines: DataFrame) -> DataFrame:
    """Parsed and validated records of a raw feed stream, with the quarantine reason."""
    return parse_records(clean_feed_records(lines)).withColumn("reason", quarantine_reason())


def ingest_good_pings(records: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Good records of a parsed feed stream as ping rows with local time."""
    good = records.filter(F.col("reason").isNull()).select(*PING_COLUMNS)
    return add_local_time(good, zone)


def ingest_quarantine(records: DataFrame) -> DataFrame:
    """Bad records of a parsed feed stream with their reason."""
    return records.filter(F.col("reason").isNotNull()).select(
        "file_path", "piece", "record", "reason", "ts_us")


def ingest_rows(records: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Every record of a parsed feed stream, good or bad, for one table that holds both.

    ``verdict`` is 'good' or 'bad'. Bad records have no local date: their time may be
    missing or lie beyond any calendar.
    """
    good = F.col("reason").isNull()
    timed = add_local_time(records, zone)
    return timed.select(
        *PING_COLUMNS, "local_ts", "local_hour", "file_path", "piece", "record", "reason",
        F.when(good, "good").otherwise("bad").alias("verdict"), F.when(good, F.col("local_date")).alias("local_date"))


def stream_requests_near_arrivals(requests: DataFrame, pings: DataFrame, within_minutes: int = 60,
                                  lateness: str = "1 minute") -> DataFrame:
    """Each request about a stop with the buses seen there from then on, within some minutes; each run once.

    Both sides wait for each other. What can match nothing any more is forgotten: a request
    after ``within_minutes``, a report once all requests before it are in. Rows that come later
    than ``lateness`` behind their own stream may be ignored.
    """
    # Event time of a request is its end, so a match is never older than what the state still holds.
    until = F.timestamp_add("MINUTE", F.lit(within_minutes), F.col("received_at"))
    waits = requests.filter("stop_id IS NOT NULL").select("request_id", "stop_id", "received_at", until.alias("until"))
    waits = waits.withWatermark("until", lateness)
    seen = pings.filter("at_stop = 1").select(
        "vehicle_journey_id", "time_frame", F.col("stop_id").alias("at"), "ts_us", F.timestamp_micros("ts_us").alias("seen_at"))
    seen = seen.dropna().withWatermark("seen_at", lateness)
    meets = F.expr(f"stop_id = at AND seen_at <= until AND seen_at >= until - INTERVAL {within_minutes} MINUTES")
    matches = waits.join(seen, meets).select("request_id", "vehicle_journey_id", "time_frame", "stop_id", "received_at", "until", "ts_us")
    first = matches.dropDuplicates(["request_id", "vehicle_journey_id", "time_frame", "until"])
    return first.select("request_id", "vehicle_journey_id", "time_frame", "stop_id", "received_at", F.timestamp_micros("ts_us").alias("seen_at"))
