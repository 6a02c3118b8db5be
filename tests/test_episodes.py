"""Congestion episodes of made-up runs against a plain count over their reports in order."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from avlkit.operators.journeys import congestion_episodes
from avlkit.schema import PING_SCHEMA

DAY, HOUR_US = dt.date(2013, 1, 18), 3_600_000_000


def test_episodes_go_on_over_hours_and_read_the_pings_once(spark):
    rng = random.Random(4)
    runs = {run: [(i * HOUR_US // 5, int(rng.random() < 0.7), rng.choice([None, 5, 6])) for i in range(40) if rng.random() < 0.6] for run in range(6)}
    runs[6] = [(0, 1, 5), (1, 0, 5), (5 * HOUR_US, 1, None), (9 * HOUR_US, 1, 6)]
    names = ("ts_us", "congestion", "stop_id")
    rows = [tuple(dict(zip(names, report), vehicle_journey_id=run, time_frame=DAY).get(f.name) for f in PING_SCHEMA) for run, reports in runs.items() for report in reports]
    want = set()
    for run, reports in runs.items():
        episodes = [list(part) for on, part in itertools.groupby(reports, lambda r: r[1] == 1) if on]
        want |= {(run, DAY, n, part[0][0], part[-1][0], len(part), part[0][2]) for n, part in enumerate(episodes, 1)}
    found = congestion_episodes(spark.createDataFrame(rows * 2, PING_SCHEMA))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
