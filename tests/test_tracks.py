"""Tracks, contacts, delay periods and revised times against plain computations. All runs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from avlkit.operators import fleet_size, periods, proximity, timetable, tracks
from avlkit.schema import PING_SCHEMA
from avlkit.tables import read_pings, read_table

DAY = dt.date(2013, 1, 18)
START = 1_358_496_000_000_000  # 8:00 of that day
PLAN = "stop_time_id long, service_date date, vehicle_journey_id long, line_id string, direction int, stop_seq int, stop_id int, scheduled_at timestamp"


def pings_of(spark, rows):
    """Pings from dicts; what a row leaves out is null."""
    return spark.createDataFrame([tuple(row.get(name) for name in PING_SCHEMA.names) for row in rows], PING_SCHEMA)


def planned(number, run, seq, stop, minute):
    return number, DAY, run, "16", 0, seq, stop, dt.datetime(2013, 1, 18, 8, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(half))


@pytest.mark.parametrize("centre", [(-6.26, 53.35), (180.0, 0.0), (20.0, 89.9995)], ids=["city", "date line", "pole"])
def test_contacts_equal_all_pairs_everywhere(spark, centre):
    rng = random.Random(3)
    wide = 0.004 / max(math.cos(math.radians(centre[1])), 1e-4)
    reports = [(rng.randrange(6), START + rng.randrange(240) * 1_000_000, (centre[0] + rng.uniform(-wide, wide) + 180) % 360 - 180,
                min(centre[1] + rng.uniform(-0.002, 0.002), 90.0)) for _ in range(300)]
    want = {}
    for a, b in itertools.product(set(reports), repeat=2):
        away = metres(a[2:], b[2:])
        if a[0] < b[0] and abs(a[1] - b[1]) <= 30_000_000 and away <= 50:
            n, first, closest = want.get((a[0], b[0]), (0, math.inf, math.inf))
            want[a[0], b[0]] = n + 1, min(first, a[1], b[1]), min(closest, away)
    rows = [{"vehicle_id": v, "ts_us": t, "longitude": x, "latitude": y} for v, t, x, y in reports + reports[:20]] + [{"ts_us": START}]
    found = {(r.vehicle_a, r.vehicle_b): (r.contacts, r.first_us, r.closest_m) for r in proximity.vehicles_close_together(pings_of(spark, rows)).collect()}
    assert found.keys() == want.keys() and len(want) > 3
    for pair, (contacts, first, closest) in want.items():
        assert found[pair][:2] == (contacts, first) and found[pair][2] == pytest.approx(closest, abs=1e-3)


def test_dropped_reports_lie_close_to_the_track():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 40, 400):
        lon, lat = -6.3 + rng.normal(0, 3e-4, n).cumsum(), 53.3 + rng.normal(0, 3e-4, n).cumsum()
        lon[n // 2 :] = lon[n // 2]
        kept = tracks.kept_points(lon, lat, 20)
        assert kept[0] == 0 and kept[-1] == n - 1
        x, y = lon * 111_195 * math.cos(math.radians(lat[0])), lat * 111_195
        for a, b in itertools.pairwise(kept):
            for i in range(a + 1, b):
                length = (x[b] - x[a]) ** 2 + (y[b] - y[a]) ** 2
                t = min(max(((x[i] - x[a]) * (x[b] - x[a]) + (y[i] - y[a]) * (y[b] - y[a])) / length, 0), 1) if length else 0
                assert math.hypot(x[i] - x[a] - t * (x[b] - x[a]), y[i] - y[a] - t * (y[b] - y[a])) <= 20 + 1e-6


def test_simplified_tracks_keep_corners(spark):
    corner = [(0, 0), (1, 0), (2, 0), (2, 1), (2, 2)]
    rows = [{"vehicle_journey_id": 1, "time_frame": DAY, "ts_us": i, "longitude": x / 100, "latitude": y / 100} for i, (x, y) in enumerate(corner)]
    rows += [dict(rows[1], longitude=0.5), rows[0], {"ts_us": 9, "vehicle_journey_id": 1}]  # a second place at one instant, a repeat, no place
    found = tracks.simplify_journey_tracks(pings_of(spark, rows)).orderBy("ts_us").collect()
    assert [(r.ts_us, r.longitude, r.latitude) for r in found] == [(0, 0.0, 0.0), (2, 0.02, 0.0), (4, 0.02, 0.02)]


def test_placement_is_the_cheapest_that_never_moves_back():
    rng = np.random.default_rng(6)
    for _ in range(60):
        away = rng.integers(0, 4, (rng.integers(1, 6), rng.integers(1, 5))).astype(float)
        every = itertools.combinations_with_replacement(range(away.shape[1]), len(away))
        want = min((sum(away[i, p] for i, p in enumerate(places)), places) for places in every)
        assert tuple(tracks.place_in_order(away)) == want[1]


def test_noisy_reports_are_placed_on_their_route(spark):
    stops = {10 + k: (-6.3 + k / 100, 53.3) for k in range(5)}
    plan = spark.createDataFrame([planned(k, 1, k + 1, stop, k) for k, stop in enumerate(stops)], PLAN)
    rows = [{"ts_us": START - 1 - k, "at_stop": 1, "stop_id": stop, "longitude": x, "latitude": y} for k, (stop, (x, y)) in enumerate(stops.items())]
    way = [0, 0, 1, 4, 1, 1, 2, 3, 4]  # the fourth report is a GPS error
    rows += [{"vehicle_journey_id": 1, "time_frame": DAY, "ts_us": START + i, "longitude": -6.299 + k / 100, "latitude": 53.301} for i, k in enumerate(way)] * 2
    found = tracks.match_runs_to_routes(pings_of(spark, rows), plan).orderBy("ts_us").collect()
    assert [r.stop_id - 10 for r in found] == [0, 0, 1, 1, 1, 1, 2, 3, 4]
    assert found[0].distance_m == pytest.approx(metres((-6.299, 53.301), stops[10]))


def plain_score(calls, rows, limit_us):
    best = np.zeros((len(calls) + 1, len(rows) + 1), np.int64)
    for i, (us, stop) in enumerate(calls, 1):
        for j, (planned_us, at) in enumerate(rows, 1):
            pair = best[i - 1, j - 1] + (limit_us - abs(us - planned_us) if stop == at else 0)
            best[i, j] = max(best[i - 1, j], best[i, j - 1], pair)
    return int(best[-1, -1])


def test_unlabelled_runs_find_the_journey_that_fits_best(spark):
    rng = random.Random(8)
    plan = {run: [(rng.randrange(6), run * 4 + k * 3) for k in range(8)] for run in range(1, 9)}
    plan[9] = plan[3]  # equally good: the smaller id counts
    rows = [planned(run * 100 + k, run, k, stop, minute) for run, stops in plan.items() for k, (stop, minute) in enumerate(stops)]
    seen = {100 + run: {} for run in plan} | {200: {77: START}}
    for run, stops in plan.items():
        for stop, minute in stops:
            if rng.random() < 0.8:
                seen[100 + run].setdefault(stop, START + minute * 60_000_000 + rng.randrange(-120, 600) * 1_000_000)
    reports = [{"vehicle_journey_id": run, "time_frame": DAY, "ts_us": us, "at_stop": 1, "stop_id": stop} for run, calls in seen.items() for stop, us in calls.items()]
    found = tracks.identify_unlabelled_runs(pings_of(spark, reports * 2), spark.createDataFrame(rows, PLAN)).collect()
    want = {}
    for run, calls in seen.items():
        ordered = sorted((us, stop) for stop, us in calls.items())
        scores = [(-plain_score(ordered, [(START + m * 60_000_000, s) for s, m in stops], 1_200_000_000), candidate) for candidate, stops in plan.items()]
        score, candidate = min(scores)
        want[run] = (candidate, -score / 1e6) if score else (None, None)
    assert {r.vehicle_journey_id: (r.matched_journey_id, r.score) for r in found} == want


def test_calls_and_planned_stops_are_not_paired_in_a_join(spark, sf_small):
    found = tracks.identify_unlabelled_runs(read_pings(spark, sf_small), read_table(spark, sf_small, "timetable"))
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 1 and "stop_id" not in joins[0]


def test_runs_compared_in_small_blocks_find_the_same(spark, sf_small, monkeypatch):
    pings, plan = read_pings(spark, sf_small), read_table(spark, sf_small, "timetable")
    runs = pings.filter("at_stop = 1").select("vehicle_journey_id", "stop_id", "ts_us").dropna().toPandas().groupby("vehicle_journey_id")
    runs = runs.agg(us=("ts_us", sorted), stops=("stop_id", list)).reset_index()
    planned = plan.selectExpr("vehicle_journey_id AS candidate", "unix_micros(scheduled_at) AS planned_us", "stop_id AS stops").toPandas()
    planned = planned.groupby("candidate").agg(list).reset_index()
    slot_us = 10**17  # all times share one slot
    usual = tracks.best_candidates(runs, planned, 1_200_000_000, 0, slot_us)
    monkeypatch.setattr(tracks, "PAIRS_AT_ONCE", 3)
    assert usual[0] and tracks.best_candidates(runs, planned, 1_200_000_000, 0, slot_us) == usual


def plain_periods(values):
    n = len(values)
    penalty = math.log(n) * np.square(np.diff(values)).mean() if n > 1 else 0
    best = None
    for size in range(n):
        for changes in itertools.combinations(range(1, n), size):
            pieces = np.split(values, changes)
            cost = sum(np.square(p - p.mean()).sum() for p in pieces) + penalty * size
            if best is None or cost < best[0] - 1e-7:
                best = cost, changes
    return [sum(i >= c for c in best[1]) for i in range(n)]


def test_periods_are_the_cheapest_split():
    rng = np.random.default_rng(9)
    cases = [np.full(5, 0.1), np.array([3.0]), np.array([1.0, 2.0])]
    cases += [np.round(rng.normal(0, 5, 9)) + np.repeat([0, shift], [4, 5]) for shift in (0, 10, 40, 200) for _ in range(5)]
    for values in cases:
        found = periods.steady_periods(values)
        assert np.unique(found, return_inverse=True)[1].tolist() == plain_periods(values)
        assert (periods.steady_periods(values + 1000) == found).all()


def test_planted_shift_in_delay_is_found(spark):
    rows = [{"line_id": "16", "ts_us": START + day * 86_400_000_000, "delay": 60 + day % 3 + (300 if day >= 6 else 0)} for day in range(13) if day != 8]
    found = periods.delay_change_points(pings_of(spark, rows)).orderBy("first_date").collect()
    assert [(r.first_date, r.last_date, r.days) for r in found] == [
        (DAY, DAY + dt.timedelta(days=5), 6), (DAY + dt.timedelta(days=6), DAY + dt.timedelta(days=12), 6)]


def test_vehicle_estimates_for_periods_and_added_dates(spark, sf_mid, scratch_dir):
    pings, path = read_pings(spark, sf_mid), os.path.join(scratch_dir, "vehicles")
    many = spark.range(3000).selectExpr("id * 7 % 1000 AS vehicle_id", f"{START} + id * 40000000 AS ts_us", "'many' AS line_id")
    days = fleet_size.ensure_local_time(pings.unionByName(many, allowMissingColumns=True))
    for part in ("local_date < '2013-01-23'", "local_date >= '2013-01-23'"):
        fleet_size.store_daily_vehicles(days.filter(part), path)
    stored = spark.read.parquet(path)
    for first, last in ((None, None), (DAY, DAY + dt.timedelta(days=1)), (dt.date(2013, 1, 20), dt.date(2013, 1, 26))):
        inside = days.filter("vehicle_id IS NOT NULL")
        if first:
            inside = inside.filter(inside.local_date.between(first, last))
        exact = {r.line_id: r["count"] for r in inside.select("line_id", "vehicle_id").distinct().groupBy("line_id").count().collect()}
        found = {r.line_id: r.vehicles_est for r in fleet_size.distinct_vehicles(stored, first, last).collect()}
        errors = [abs(found[line] - n) <= 0.05 * n + 1 for line, n in exact.items()]
        assert np.mean(errors) >= 0.95 and found.keys() == exact.keys()
        assert first or found["many"] > 900
    assert fleet_size.distinct_vehicles(stored, dt.date(2012, 1, 1), dt.date(2012, 1, 2)).count() == 0


def test_revised_times_never_fall_and_fit_best(spark):
    values, weights = np.array([5.0, 3, 4, 9, 8, 8.5]), np.array([1.0, 3, 1, 2, 2, 1])
    found = timetable.steady_rise(values, weights)
    rng, cost = np.random.default_rng(1), (weights * (found - values) ** 2).sum()
    assert (np.diff(found) >= 0).all()
    for _ in range(500):
        other = np.sort(found + rng.normal(0, 0.3, 6))
        assert (weights * (other - values) ** 2).sum() >= cost - 1e-9
    rows = [planned(seq, 1, seq, seq, 5 * seq) for seq in (1, 2, 3, 4)]
    reports = [{"vehicle_journey_id": 1, "time_frame": DAY, "at_stop": 1, "stop_id": stop, "ts_us": START + s * 1_000_000} for stop, s in ((1, 300), (2, 200), (4, 900))]
    found = timetable.revise_timetable(spark.createDataFrame(rows + rows[:2], PLAN), pings_of(spark, reports * 2)).orderBy("stop_seq").collect()
    assert [(r.arrivals, r.proposed_s) for r in found] == [(1, 29_050.0), (1, 29_050.0), (0, None), (1, 29_700.0)]


def test_placed_runs_take_little_memory():
    rng = np.random.default_rng(2)
    runs, reports = 200, 300
    columns = [pd.Series([rng.uniform(0, 0.1, n) for _ in range(runs)]) for n in (reports, reports, 20, 20)]
    tracemalloc.start()
    found = tracks.place_runs(*columns)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["at"].map(len).eq(reports).all() and peak < 40 * runs * reports
