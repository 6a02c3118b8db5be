"""The stop network against a plain breadth-first search over the same line-stop pairs."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from avlkit.operators import network, stops
from avlkit.schema import TIMETABLE_SCHEMA
from avlkit.tables import read_pings, read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def pings_mid(spark, sf_mid):
    return read_pings(spark, sf_mid)


def _pairs(pings, skip_zero: bool):
    pairs = stops.line_stop_pairs(pings)
    if skip_zero:
        pairs = pairs.filter(F.col("line_id") != "0")
    by_line: dict = {}
    by_stop: dict = {}
    for r in pairs.collect():
        by_line.setdefault(r.line_id, set()).add(r.stop_id)
        by_stop.setdefault(r.stop_id, set()).add(r.line_id)
    return by_line, by_stop


def test_reachability_matches_bfs(pings_mid):
    by_line, by_stop = _pairs(pings_mid, skip_zero=True)
    origin = sorted(by_stop)[0]
    best = {origin: 0}
    frontier = {origin}
    for changes in range(0, 3):
        lines = {ln for s in frontier for ln in by_stop.get(s, ())}
        nxt = {s for ln in lines for s in by_line[ln]} - set(best)
        for s in nxt:
            best[s] = changes
        frontier = nxt
    got = {r.stop_id: r.changes for r in network.stop_reachability(pings_mid, origin, 2).collect()}
    assert got == best


def test_components_match_union_find(pings_mid):
    by_line, by_stop = _pairs(pings_mid, skip_zero=False)
    parent = {s: s for s in by_stop}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in by_line.values():
        first, *rest = sorted(members)
        for s in rest:
            a, b = find(first), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict = {}
    for s in by_stop:
        groups.setdefault(find(s), []).append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.stop_id: (r.component, r.size) for r in network.stop_network_components(pings_mid).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    # Made-up lines that each link two neighbouring stops.
    rows = [(f"L{i}", stop, 1) for i in range(150) for stop in (i, i + 1)]
    found = network.stop_network_components(spark.createDataFrame(rows, "line_id STRING, stop_id INT, at_stop INT"))
    assert {(r.component, r["size"]) for r in found.collect()} == {(0, 151)}


def _importance(rows):
    """The solution of the dense system of equations, from (run, date, seq, scheduled, stop) rows."""
    stops = sorted({r[-1] for r in rows})
    at = {stop: i for i, stop in enumerate(stops)}
    runs: dict = {}
    for run, date, *place in sorted(set(rows)):
        runs.setdefault((run, date), []).append(at[place[-1]])
    trips = np.zeros((len(stops), len(stops)))
    for path in runs.values():
        np.add.at(trips, (path[:-1], path[1:]), 1)
    leaving = trips.sum(axis=1, keepdims=True)
    share = np.where(leaving > 0, trips / np.maximum(leaving, 1), 1 / len(stops))
    found = np.linalg.solve(np.eye(len(stops)) - 0.85 * share.T, np.full(len(stops), 0.15 / len(stops)))
    return dict(zip(stops, found))


def _compare_importance(timetable):
    columns = ["vehicle_journey_id", "service_date", "stop_seq", "scheduled_at", "stop_id"]
    want = _importance([tuple(r) for r in timetable.select(*columns).collect()])
    got = {r.stop_id: r.importance for r in network.stop_importance(timetable).collect()}
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[stop] == pytest.approx(want[stop], rel=1e-7) for stop in want)
    return got


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_stop_importance_solves_its_equations(spark, folder):
    _compare_importance(read_table(spark, os.path.join(data_root(), folder), "timetable"))


def test_stop_importance_of_small_networks(spark):
    # Made-up runs: a loop, a stop that follows itself, a dead end, a run of one stop and a repeated row.
    day, eight = dt.date(2013, 1, 18), dt.datetime(2013, 1, 18, 8)
    runs = {1: [1, 2, 3, 1], 2: [2, 2, 4], 3: [5], 4: [3, 4]}
    rows = [(10 * run + seq, day, run, "1", 0, seq, stop, eight) for run, path in runs.items() for seq, stop in enumerate(path)]
    once = _compare_importance(spark.createDataFrame([*rows, (99, *rows[0][1:])], TIMETABLE_SCHEMA))
    again = [(100 + r[0], r[1], r[2] + 10, *r[3:]) for r in rows]
    twice = _compare_importance(spark.createDataFrame(rows + again, TIMETABLE_SCHEMA))
    assert twice == pytest.approx(once) and once[5] < once[1]
    assert network.stop_importance(spark.createDataFrame([], TIMETABLE_SCHEMA)).collect() == []
