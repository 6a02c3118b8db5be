"""When the next bus of each line should reach a stop, as it could be known at the moment of asking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlkit.operators.timetable import PLANNED_RUN, schedule_adherence

HOUR_US = 3_600_000_000
ROW = ["stop_time_id", "vehicle_journey_id", "line_id"]


def _by_hour(spans: DataFrame, first_us: Column, last_us: Column) -> DataFrame:
    """Repeats each span (from_us, to_us) for the hours that it touches between the first and the last request."""
    start, end = F.greatest("from_us", first_us), F.least(F.col("to_us") - 1, last_us)
    hours = F.sequence(F.floor(start / HOUR_US), F.floor(end / HOUR_US))
    return spans.filter(start <= end).withColumn("hour", F.explode(hours))


def _runs_to_start(rows: DataFrame) -> DataFrame:
    """Spans in which a planned stop is the next one of its line among the runs that haven't started.

    In that time every earlier row of the line at the stop is past or its run is under way,
    so spans of one line don't overlap. Rows are ordered within each UTC date, and what
    ends last on earlier dates is carried over.
    """
    place = ["stop_id", "line_id"]
    rows = rows.withColumn("to_us", F.least("planned_us", "started_us")).withColumn("date", F.floor(F.col("planned_us") / (24 * HOUR_US)))
    earlier = Window.partitionBy(*place).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    dates = rows.groupBy(*place, "date").agg(F.max("to_us").alias("last")).withColumn("carried", F.max("last").over(earlier))
    before = Window.partitionBy(*place, "date").orderBy("planned_us", "stop_time_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.greatest(F.max("to_us").over(before), "carried"), F.lit(-(2**62)))
    return rows.join(dates.drop("last"), [*place, "date"]).withColumn("from_us", start).drop("date", "carried")


def answer_next_buses(requests: DataFrame, timetable: DataFrame, pings: DataFrame) -> DataFrame:
    """For each request about a stop and each line: the planned stop expected next, and when.

    A request is answered as of ``received_at``: a run is expected as late as it was at its
    latest arrival known by then, or on time before its first. Runs known to have reached
    the stop, or a later one, don't count. Requests without a stop have no answer.
    """
    planned = schedule_adherence(timetable, pings)
    arrived, us = F.unix_micros("arrived_at"), F.unix_micros("scheduled_at")
    event = F.struct(arrived.alias("us"), "stop_seq", "stop_time_id", (arrived - us).alias("late_us"))
    runs = planned.filter("arrived_at IS NOT NULL").groupBy(*PLANNED_RUN).agg(
        F.min(arrived).alias("started_us"), F.max(arrived - us).alias("most_late_us"), F.array_sort(F.collect_list(event)).alias("events"))
    rows = timetable.withColumn("planned_us", us).join(runs, PLANNED_RUN, "left")

    asked = requests.filter("stop_id IS NOT NULL").select("request_id", "stop_id", F.unix_micros("received_at").alias("us"))
    asked = asked.withColumn("hour", F.floor(F.col("us") / HOUR_US))
    span = asked.select(F.min("us")).scalar(), asked.select(F.max("us")).scalar()
    meets = (F.col("us") >= F.col("from_us")) & (F.col("us") < F.col("to_us"))

    to_start = _by_hour(_runs_to_start(rows.select("stop_id", *ROW, "planned_us", "started_us")), *span)
    waiting = asked.join(to_start, ["stop_id", "hour"]).filter(meets).select("request_id", *ROW, "planned_us", F.col("planned_us").alias("expected_us"))

    under_way = rows.filter("started_us IS NOT NULL").withColumns(
        {"from_us": F.col("started_us"), "to_us": F.col("planned_us") + F.col("most_late_us")})
    under_way = _by_hour(under_way.select("stop_id", *ROW, "service_date", "stop_seq", "planned_us", "from_us", "to_us"), *span)
    coming = asked.join(under_way, ["stop_id", "hour"]).filter(meets).drop("stop_id", "hour", "from_us", "to_us")
    known = F.filter("events", lambda e: e["us"] <= F.col("us"))
    coming = coming.join(runs.select(*PLANNED_RUN, "events"), PLANNED_RUN).withColumn("known", known)
    coming = coming.filter(~F.exists("known", lambda e: e["stop_seq"] >= F.col("stop_seq")))
    coming = coming.withColumn("expected_us", F.col("planned_us") + F.element_at("known", -1)["late_us"]).filter("expected_us > us")

    offers = waiting.unionByName(coming.select(waiting.columns))
    best = offers.groupBy("request_id", "line_id").agg(F.min(F.struct("expected_us", "stop_time_id", "vehicle_journey_id", "planned_us")).alias("b"))
    return best.select("request_id", "line_id", "b.stop_time_id", "b.vehicle_journey_id",
                       F.timestamp_micros("b.planned_us").alias("scheduled_at"), F.timestamp_micros("b.expected_us").alias("expected_at"))
