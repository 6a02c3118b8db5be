"""Reports whose answers are estimates or learned: checked against exact brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from avlkit.functions.localtime import add_local_time
from avlkit.operators import delays, eta, stops
from avlkit.tables import read_pings


@pytest.fixture(scope="module")
def pings_mid(spark, sf_mid):
    return read_pings(spark, sf_mid)


def _within(est: int, exact: int, share: float) -> bool:
    return abs(est - exact) <= share * exact + 1


def test_approx_journeys_per_stop_day(pings_mid):
    est = stops.approx_journeys_per_stop_day(pings_mid)
    exact = (
        add_local_time(pings_mid)
        .filter((F.col("at_stop") == 1) & F.col("stop_id").isNotNull() & F.col("vehicle_journey_id").isNotNull())
        .groupBy("stop_id", "local_date").agg(F.count_distinct("vehicle_journey_id").alias("n"))
    )
    rows = est.join(exact, ["stop_id", "local_date"], "full").collect()
    assert all(r.journeys_est is not None and r.n is not None for r in rows)
    close = sum(_within(r.journeys_est, r.n, 0.05) for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(_within(r.journeys_est, r.n, 0.15) for r in rows)


def test_delay_quantiles_rank_bounds(pings_mid):
    got = {r.line_id: r for r in delays.delay_quantiles_per_line(pings_mid).collect()}
    values: dict = {}
    for r in pings_mid.select("line_id", "delay").filter(F.col("delay").isNotNull()).collect():
        values.setdefault(r.line_id, []).append(r.delay)
    assert set(got) == set(values)
    for line, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[line]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (line, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (line, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_eta_beats_stop_mean_baseline(spark, scratch_dir, folder):
    from tests.conftest import data_root

    pings = read_pings(spark, os.path.join(data_root(), folder))
    cutoff = dt.date(2013, 1, 16)
    pred = eta.eta_model(pings, f"{scratch_dir}/model", cutoff)
    labels = eta.arrival_labels(pings)
    train = labels.filter(F.col("time_frame") < F.lit(cutoff))
    overall = train.agg(F.avg("actual_minutes")).first()[0]
    base = train.groupBy("line_id", "direction", "stop_id").agg(F.avg("actual_minutes").alias("b"))
    keys = ["vehicle_journey_id", "time_frame", "stop_id"]
    joined = (
        pred.join(labels.select(*keys, "line_id", "direction"), keys)
        .join(base, ["line_id", "direction", "stop_id"], "left")
    )
    row = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_minutes").isNull()).alias("nulls"),
        F.avg(F.abs(F.col("predicted_minutes") - F.col("actual_minutes"))).alias("mae"),
        F.avg(F.abs(F.coalesce("b", F.lit(overall)) - F.col("actual_minutes"))).alias("baseline"),
    ).first()
    assert row.n > 0 and row.nulls == 0
    assert row.mae <= row.baseline
    assert os.path.isdir(f"{scratch_dir}/model/stops") and os.path.isdir(f"{scratch_dir}/model/hours")


def test_line_route_order_is_consistent(spark, sf_mid):
    from avlkit.operators import journeys

    pings = read_pings(spark, sf_mid)
    routes = journeys.line_route_order(pings, min_share=0.25).collect()
    assert routes
    seqs = journeys.journey_stop_sequence(pings).join(journeys.run_line_directions(pings),
                                                      ["vehicle_journey_id", "time_frame"]).collect()
    by_route: dict = {}
    for r in seqs:
        by_route.setdefault((r.line_id, r.direction), []).append(list(r.stops))
    for route in routes:
        runs = by_route[(route.line_id, route.direction)]
        assert route.runs == len(runs)
        stops_ = list(route.stops)
        assert len(stops_) == len(set(stops_)) == route.n_stops
        for s in stops_:
            assert sum(s in run for run in runs) >= 0.25 * len(runs)
        # Consecutive route stops appear in that order in most runs that visit both.
        agree = total = 0
        for a, b in zip(stops_, stops_[1:]):
            for run in runs:
                if a in run and b in run:
                    total += 1
                    agree += run.index(a) < run.index(b)
        assert total == 0 or agree >= 0.5 * total
