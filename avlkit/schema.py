"""Column layout of a bus position report (a "ping") and of the feed it arrives in.

The automatic vehicle location feed delivers headerless comma-separated lines whose
fifteen fields bind by position to the columns below. The schema is always declared,
never inferred, so a malformed field can be detected instead of silently changing a
column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen feed fields in delivery order, with their Spark types.
PING_FIELDS: list[tuple[str, T.DataType]] = [
    ("ts_us", T.LongType()),
    ("line_id", T.StringType()),
    ("direction", T.IntegerType()),
    ("journey_id", T.StringType()),
    ("time_frame", T.DateType()),
    ("vehicle_journey_id", T.LongType()),
    ("operator", T.StringType()),
    ("congestion", T.IntegerType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("delay", T.IntegerType()),
    ("block_id", T.IntegerType()),
    ("vehicle_id", T.IntegerType()),
    ("stop_id", T.IntegerType()),
    ("at_stop", T.IntegerType()),
]

PING_COLUMNS: list[str] = [name for name, _ in PING_FIELDS]

PING_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in PING_FIELDS])

# Columns that add_local_time derives from ts_us.
LOCAL_TIME_COLUMNS: list[str] = ["local_ts", "local_date", "local_hour"]

PING_DDL = ", ".join(f"{name} {dtype.simpleString().upper()}" for name, dtype in PING_FIELDS)


def ping_schema_with(*extra: tuple[str, T.DataType]) -> T.StructType:
    """The ping schema followed by extra nullable fields."""
    return T.StructType(
        list(PING_SCHEMA.fields) + [T.StructField(name, dtype, True) for name, dtype in extra]
    )


# The stored tables besides pings, with their declared schemas.
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_uid", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

VIEWPORT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("start_longitude", T.DoubleType()),
    T.StructField("start_latitude", T.DoubleType()),
    T.StructField("end_longitude", T.DoubleType()),
    T.StructField("end_latitude", T.DoubleType()),
])

TRAVEL_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("line_text", T.StringType()),
    T.StructField("stop_id", T.IntegerType()),
])

STOP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("local_hour", T.IntegerType()),
    T.StructField("stop_id", T.IntegerType()),
])

TIMETABLE_SCHEMA = T.StructType([
    T.StructField("stop_time_id", T.LongType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("vehicle_journey_id", T.LongType()),
    T.StructField("line_id", T.StringType()),
    T.StructField("direction", T.IntegerType()),
    T.StructField("stop_seq", T.IntegerType()),
    T.StructField("stop_id", T.IntegerType()),
    T.StructField("scheduled_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "timetable": TIMETABLE_SCHEMA,
    "pings": PING_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "viewport_requests": VIEWPORT_REQUESTS_SCHEMA,
    "travel_requests": TRAVEL_REQUESTS_SCHEMA,
    "stop_requests": STOP_REQUESTS_SCHEMA,
}
