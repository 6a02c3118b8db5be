"""Column helpers against plain Python on generated inputs."""

from __future__ import annotations

import datetime as dt
import math
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from avlkit.functions.lines import is_numbered_line
from avlkit.functions.localtime import add_local_time, strict_date

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800_000_000), min_size=50, max_size=200),
       st.sampled_from(["Europe/Dublin", "America/New_York", "Australia/Lord_Howe", "Asia/Kathmandu"]))
def test_local_time_matches_zoneinfo(spark, instants, zone):
    df = spark.createDataFrame([(x,) for x in instants], "ts_us BIGINT")
    got = [(r.ts_us, r.local_ts, r.local_date, r.local_hour) for r in add_local_time(df, zone).collect()]
    tz = ZoneInfo(zone)
    for ts, local_ts, local_date, local_hour in got:
        wall = dt.datetime.fromtimestamp(ts // 1_000_000, tz).replace(tzinfo=None)
        assert (local_ts, local_date, local_hour) == (wall, wall.date(), wall.hour)


def _python_strict(text):
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    digits = text[:4] + text[5:7] + text[8:]
    if not all(c in "0123456789" for c in digits):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.dates().map(lambda d: d.strftime("%d/%m/%Y")),
    st.dates(min_value=dt.date(1900, 1, 1)).map(lambda d: " " + d.isoformat()),
    st.tuples(st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.text(max_size=12),
    st.none(),
), min_size=50, max_size=200))
def test_strict_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [(r.t, r.d) for r in df.select("t", strict_date("t").alias("d")).collect()]
    for text, parsed in got:
        assert parsed == _python_strict(text), text


def _python_numbered(text):
    if text is None:
        return False
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all(c in "0123456789" for c in body):
        return False
    v = int(t)
    return 0 < v <= 2**31 - 1


@SETTINGS
@given(st.lists(st.one_of(
    st.integers(-5, 3_000_000_000).map(str),
    st.integers(0, 500).map(lambda v: f" {v} "),
    st.sampled_from(["46A", "0", "1.5", "", " ", "017", "+7", "-3", "39a", "2147483647", "2147483648"]),
    st.text(alphabet="0123456789A. ", max_size=6),
    st.none(),
), min_size=50, max_size=200))
def test_numbered_lines_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line_id STRING")
    for r in df.select("line_id", is_numbered_line("line_id").alias("ok")).collect():
        assert r.ok == _python_numbered(r.line_id), r.line_id
