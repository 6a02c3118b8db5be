"""Local wall-clock time of a ping, independent of the session time zone.

``ts_us`` is an instant in epoch microseconds. The wall clock in the service zone is
computed by building the UTC wall clock as a zone-less timestamp and converting it
with ``convert_timezone``; neither step reads ``spark.sql.session.timeZone``. All of it
is built-in expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avlkit.config import BASELINE_CUTOFF, SERVICE_ZONE

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def local_ts_of(ts_us: Column | str, zone: str = SERVICE_ZONE) -> Column:
    """Wall clock in ``zone`` of an epoch-microsecond instant, truncated to whole seconds."""
    us = F.col(ts_us) if isinstance(ts_us, str) else ts_us
    whole_seconds_us = us - F.pmod(us, F.lit(1_000_000))
    utc_wall = F.timestamp_add("MICROSECOND", whole_seconds_us, F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_date_of(ts_us: Column | str, zone: str = SERVICE_ZONE) -> Column:
    return local_ts_of(ts_us, zone).cast("date")


def local_hour_of(ts_us: Column | str, zone: str = SERVICE_ZONE) -> Column:
    return F.hour(local_ts_of(ts_us, zone)).cast("int")


def add_local_time(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Add ``local_ts`` (TIMESTAMP_NTZ), ``local_date`` and ``local_hour`` in ``zone``.

    Daylight-saving rules of the zone apply: both passes of a repeated autumn hour map
    to the same wall time. A null ``ts_us`` gives three nulls.
    """
    return with_date_hour(pings.withColumn("local_ts", local_ts_of("ts_us", zone)))


def with_date_hour(df: DataFrame) -> DataFrame:
    """Add ``local_date`` and ``local_hour`` from an existing ``local_ts`` wall-clock column."""
    return df.withColumns({
        "local_date": F.col("local_ts").cast("date"),
        "local_hour": F.hour("local_ts").cast("int"),
    })


def ensure_local_time(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Add the local time columns unless the table already carries them.

    A ping table stored by ``load_ping_table`` is partitioned by ``local_date``;
    reusing that column lets filters on the date prune whole partitions.
    """
    if all(c in pings.columns for c in ("local_ts", "local_date", "local_hour")):
        return pings
    return add_local_time(pings.drop("local_ts", "local_date", "local_hour"), zone)


def split_at_date(pings: DataFrame, cutoff: dt.date = BASELINE_CUTOFF,
                  zone: str = SERVICE_ZONE) -> DataFrame:
    """Tag each ping 'baseline' (local date before ``cutoff``) or 'evaluation' (on or after).

    The cutoff is a local calendar date, not a UTC instant and not ``time_frame``.
    A null local date gets a null period.
    """
    p = ensure_local_time(pings, zone)
    d = F.col("local_date")
    cut = F.lit(cutoff)
    period = F.when(d < cut, "baseline").when(d >= cut, "evaluation")
    return p.select("ts_us", "vehicle_journey_id", "local_date", period.alias("period"))


def strict_date(text: Column | str) -> Column:
    """Parse text that is exactly a valid ``yyyy-MM-dd`` date; anything else is null.

    No trimming: ' 2013-01-15', '15/01/2013' and '2013-02-30' are all null.
    """
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(t, "yyyy-MM-dd")
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped & (F.date_format(parsed, "yyyy-MM-dd") == t), parsed)


def utc_window_us(date: dt.date, hour: int | None = None, zone: str = SERVICE_ZONE,
                  pad_hours: int = 3) -> tuple[int, int]:
    """A range of epoch microseconds that surely contains every instant of a local date or hour.

    The range is padded by ``pad_hours`` on both sides, so daylight-saving gaps and
    repeated hours never cut it short. It is only a pre-filter that Parquet can push
    into row-group statistics; the exact local-time predicate is always applied too.
    """
    tz = ZoneInfo(zone)
    start = dt.datetime.combine(date, dt.time(hour or 0))
    end = start + (dt.timedelta(hours=1) if hour is not None else dt.timedelta(days=1))
    pad = dt.timedelta(hours=pad_hours)
    lo = (start.replace(tzinfo=tz) - pad).timestamp()
    hi = (end.replace(tzinfo=tz) + pad).timestamp()
    return int(lo) * 1_000_000, int(hi) * 1_000_000


def in_local_window(date: dt.date, hour: int | None = None, zone: str = SERVICE_ZONE) -> Column:
    """Pushable ``ts_us`` range predicate covering a local date (and hour)."""
    lo, hi = utc_window_us(date, hour, zone)
    return (F.col("ts_us") >= F.lit(lo)) & (F.col("ts_us") < F.lit(hi))
