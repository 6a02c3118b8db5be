"""Trip planning on the timetable, against answers worked out by hand."""

import datetime as dt

from avlkit.operators.timetable import earliest_arrivals

DAY = dt.date(2013, 1, 18)


def _at(minute):
    return dt.datetime(2013, 1, 18, 8, minute, tzinfo=dt.timezone.utc)


def test_earliest_arrivals_with_changes(spark):
    # Made-up runs: (run, stop and minute after eight in order).
    runs = [
        (1, [(10, 0), (20, 10), (30, 40)]),  # direct to 30, slowly
        (2, [(20, 10), (30, 20), (40, 20)]),  # a change without a wait at 20
        (3, [(20, 9), (50, 12)]),  # leaves 20 too early
        (4, [(60, 5), (10, 6)]),  # ends at the origin
        (5, [(40, 20), (70, 20)]),  # three stops in one minute
    ]
    rows = [(DAY, run, seq, stop, _at(minute)) for run, stops in runs for seq, (stop, minute) in enumerate(stops, 1)]
    rows += [(dt.date(2013, 1, 19), 9, seq, stop, _at(0)) for seq, stop in enumerate((10, 80), 1)]
    timetable = spark.createDataFrame(rows + rows[:4], "service_date date, vehicle_journey_id long, stop_seq int, stop_id int, scheduled_at timestamp")
    found = {r.stop_id: (r.arrive_at.astimezone(dt.timezone.utc), r.rides) for r in earliest_arrivals(timetable, 10, _at(0)).collect()}
    assert found == {10: (_at(0), 0), 20: (_at(10), 1), 30: (_at(20), 2), 40: (_at(20), 2), 70: (_at(20), 3)}
    assert [r.stop_id for r in earliest_arrivals(timetable.limit(0), 5, _at(0)).collect()] == [5]
