"""Hand-written pings with known answers, covering midlines, box edges, midnight and nulls.

The seventeen rows below are made up for these tests. Parameters: zone Europe/Dublin,
cutoff 2013-01-16, date 2013-01-15, hour 8, stop 20, line '1'; the box is latitude
53.3 to 53.5 and longitude -6.2 to -6.0.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from avlkit.functions.localtime import add_local_time, split_at_date
from avlkit.operators import areas, delays, journeys, stops
from avlkit.schema import PING_DDL

GOLDEN_CSV = """\
1358236800000000,1,0,00010001,2013-01-15,101,D1,0,-6.0,53.5,60,1001,9001,10,0
1358237100000000,1,0,00010001,2013-01-15,101,D1,0,-6.1,53.4,120,1001,9001,20,1
1358237160000000,1,0,00010001,2013-01-15,101,D1,1,-6.11,53.41,180,1001,9001,20,1
1358237400000000,1,0,00010001,2013-01-15,102,D1,0,-6.5,53.0,0,1002,9002,10,1
1358238300000000,1,0,00010001,2013-01-15,102,D1,0,-6.12,53.42,40,1002,9002,20,1
1358238600000000,10,1,00101001,2013-01-15,201,D2,0,-6.13,53.43,-60,2001,9003,20,1
1358240400000000,10,1,00101001,2013-01-15,201,D2,0,-6.4,53.4,-120,2001,9003,30,1
1358238900000000,2,0,00020001,2013-01-15,,D2,0,-6.14,53.44,100,3001,9004,20,1
1358240700000000,46A,0,046A0001,2013-01-15,301,HN,0,-6.1,53.1,300,4001,9005,40,1
1358241000000000,0,0,00000001,2013-01-15,401,HN,0,-6.25,53.4,200,5001,9006,50,0
1358294399999999,10,1,00101001,2013-01-15,202,D2,1,-6.4,53.1,0,2002,9007,30,0
1358294400000000,10,1,00101001,2013-01-15,202,D2,1,-6.4,53.1,90,2002,9007,30,0
1358323200000000,1,0,00010001,2013-01-16,101,D1,1,-6.1,53.4,0,1001,9001,20,1
1358323260000000,1,0,00010001,2013-01-16,101,D1,1,-6.15,53.35,-30,1001,9001,60,1
1358326800000000,1,0,00010001,2013-01-16,101,D1,1,-6.2,53.3,,1001,9001,70,1
1358327100000000,,0,,2013-01-16,501,,0,-6.4,53.4,-80,6001,9008,80,1
1358327400000000,2,0,00020001,2013-01-16,601,SL,0,,,,3002,9009,,1
"""

D15, D16 = dt.date(2013, 1, 15), dt.date(2013, 1, 16)
BOX = {"min_lat": 53.3, "min_lon": -6.2, "max_lat": 53.5, "max_lon": -6.0}


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame([(x,) for x in GOLDEN_CSV.splitlines()], "value STRING")
    parsed = lines.select(F.from_csv("value", PING_DDL).alias("p")).select("p.*")
    return parsed.cache()


def test_midpoint(golden):
    row = areas.geo_midpoint(golden).first()
    assert (row.mid_lon, row.mid_lat) == (-6.25, 53.25)


def test_assign_area_counts(golden):
    got = {r.area: r["count"] for r in areas.assign_area(golden).groupBy("area").count().collect()}
    assert got == {"Area 1": 9, "Area 2": 3, "Area 3": 2, "Area 4": 1}


def test_split_at_date(golden):
    got = {r.period: r["count"] for r in split_at_date(golden, D16).groupBy("period").count().collect()}
    assert got == {"baseline": 11, "evaluation": 6}


def test_buses_per_area(golden):
    got = [tuple(r) for r in areas.buses_per_area(golden).collect()]
    assert got == [(D15, "Area 1", 4), (D15, "Area 2", 2), (D15, "Area 3", 1), (D15, "Area 4", 1),
                   (D16, "Area 1", 1), (D16, "Area 2", 1), (D16, "Area 3", 1)]


def test_hourly_traffic_baseline_and_busy(golden):
    got = sorted(tuple(r) for r in areas.hourly_area_traffic(golden, D16).collect())
    assert got == [("Area 1", D15, 8, 4), ("Area 2", D15, 8, 1), ("Area 2", D15, 23, 1),
                   ("Area 3", D15, 9, 1), ("Area 4", D15, 9, 1)]
    assert areas.traffic_baseline(golden, D16).first().avg_journeys == pytest.approx(1.6)
    assert [tuple(r) for r in areas.busy_areas(golden, D16).collect()] == [("Area 1", 3)]
    got = sorted(tuple(r) for r in areas.congested_buses(golden, D16).collect())
    assert got == [("Area 1", D16, 8, 2), ("Area 1", D16, 9, 1)]


def test_delays(golden):
    assert delays.global_avg_delay(golden).first().avg_delay == pytest.approx(800 / 15)
    got = [tuple(r) for r in delays.delay_dates_per_line(golden).collect()]
    assert got == [("1", D15, 80.0), ("10", D16, 90.0), ("2", D15, 100.0)]
    got = [(r.operator, None if r.avg_delay is None else round(r.avg_delay, 6))
           for r in delays.operator_delay(golden).collect()]
    assert got == [("SL", None), (None, -80.0), ("D2", 2.0), ("D1", 52.857143), ("HN", 250.0)]
    lday = {(r.line_id, r.local_date): r.avg_delay for r in delays.line_day_delay(golden).collect()}
    assert lday[("0", D15)] == 200 and lday[("2", D16)] is None and lday[(None, D16)] == -80


def test_stops_per_line(golden):
    got = {r.line_id: list(r.stops) for r in stops.stops_per_line(golden).collect()}
    assert got == {"1": [10, 20, 60, 70], "10": [20, 30], "2": [20], "46A": [40], None: [80]}


def test_buses_at_stop_and_head(golden):
    got = [tuple(r) for r in stops.buses_at_stop(golden, D15, 8, 20).collect()]
    assert got == [("1", 3), ("10", 1), ("2", 1)]
    head = [r.line_id for r in stops.buses_at_stop(golden, D15, 8, 20).limit(2).collect()]
    assert head == ["1", "10"]


def test_stop_visits_in_box_and_viewport(golden):
    got = [tuple(r) for r in stops.stop_visits_in_box(golden, **BOX).collect()]
    assert got == [(D15, 8, 4), (D16, 8, 1)]
    pts = sorted(tuple(r) for r in stops.viewport_points(
        golden, start_lat=53.5, start_lon=-6.2, end_lat=53.3, end_lon=-6.0).collect())
    assert pts == sorted([(-6.1, 53.4), (-6.12, 53.42), (-6.13, 53.43), (-6.14, 53.44), (-6.15, 53.35)])
    swapped = stops.viewport_points(golden, start_lat=53.3, start_lon=-6.0, end_lat=53.5, end_lon=-6.2)
    assert swapped.count() == 0


def test_time_to_stop(golden):
    per = {r.vehicle_journey_id: r.minutes
           for r in journeys.journey_time_to_stop(golden, "1", D15, 20).collect()}
    assert per == {101: 5.0, 102: 15.0}
    row = journeys.time_to_stop(golden, "1", D15, 20).first()
    assert (row.avg_minutes, row.journeys) == (10.0, 2)
    assert row.message == "Time to bus stop 20 for line 1, at date 2013-01-15: 10.000000 minutes"
    none = journeys.time_to_stop(golden, "1", D15, 999).first()
    assert (none.avg_minutes, none.journeys, none.message) == (None, 0, None)


def test_journey_starts_within_line_day(golden):
    day = journeys.line_day_pings(golden, "1", D15)
    got = {r.vehicle_journey_id: r.start_us for r in journeys.journey_starts(day).collect()}
    assert got == {101: 1358236800000000, 102: 1358237400000000}


def test_local_time_is_session_zone_independent(spark):
    cases = [
        (1358294399999999, dt.datetime(2013, 1, 15, 23, 59, 59)),
        (1362882600000000, dt.datetime(2013, 3, 10, 2, 30, 0)),
        (1364691599000000, dt.datetime(2013, 3, 31, 0, 59, 59)),
        (1364691600000000, dt.datetime(2013, 3, 31, 2, 0, 0)),
        (1372721400000000, dt.datetime(2013, 7, 2, 0, 30, 0)),
        (1382833800000000, dt.datetime(2013, 10, 27, 1, 30, 0)),
        (1382837400000000, dt.datetime(2013, 10, 27, 1, 30, 0)),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ts_us BIGINT")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Athens", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.local_ts for r in add_local_time(df).orderBy("ts_us").collect()]
            assert got == [c[1] for c in cases], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_numbered_lines(golden):
    kept = delays.numbered_lines(golden)
    assert kept.count() == 14
    assert {r.line_id for r in kept.select("line_id").distinct().collect()} == {"1", "10", "2"}


def test_dedupe_by_key_keeps_earliest_whole_row(golden):
    timed = add_local_time(golden)
    kept = stops.dedupe_by_key(timed, ["vehicle_journey_id", "local_date"])
    assert kept.columns == timed.columns
    rows = {(r.vehicle_journey_id, r.local_date): r.ts_us for r in kept.collect()}
    assert len(rows) == 11
    assert rows[(101, D15)] == 1358236800000000 and rows[(None, D15)] == 1358238900000000


def test_union_areas_matches_grouping(golden):
    from avlkit.operators.reports import order_report, report_head, union_areas

    with_area = areas.assign_area(add_local_time(golden))
    per_area = {a: with_area.filter(F.col("area") == a).drop("area") for a in areas.AREAS}
    stacked = union_areas(per_area)
    assert stacked.count() == with_area.count() == 15
    by_union = sorted(tuple(r) for r in stacked.groupBy("local_date", "area").agg(
        areas.journeys_count().alias("j")).collect())
    by_group = [tuple(r) for r in areas.buses_per_area(golden).collect()]
    assert by_union == sorted(by_group)
    counts = stops.buses_at_stop(golden, D15, 8, 20)
    assert [r.line_id for r in order_report(counts, ["line_id"]).collect()] == ["1", "10", "2"]
    assert [r.line_id for r in report_head(counts, ["line_id"], 2).collect()] == ["1", "10"]


def test_empty_input(spark):
    from avlkit.schema import PING_SCHEMA

    empty = spark.createDataFrame([], PING_SCHEMA)
    mid = areas.geo_midpoint(empty).collect()
    assert len(mid) == 1 and all(v is None for v in mid[0])
    assert areas.buses_per_area(empty).count() == 0
    assert areas.traffic_baseline(empty).first().avg_journeys is None
    assert areas.busy_areas(empty).count() == 0
    assert areas.congested_buses(empty).count() == 0
    assert delays.global_avg_delay(empty).first().avg_delay is None
    assert delays.delay_dates_per_line(empty).count() == 0
    assert delays.operator_delay(empty).count() == 0
    assert stops.stops_per_line(empty).count() == 0
    assert stops.buses_at_stop(empty, D15, 8, 20).count() == 0
    assert stops.stop_visits_in_box(empty, **BOX).count() == 0
    row = journeys.time_to_stop(empty, "1", D15, 20).collect()
    assert [(r.avg_minutes, r.journeys, r.message) for r in row] == [(None, 0, None)]
