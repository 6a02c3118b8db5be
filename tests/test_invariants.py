"""Properties every report must keep, and the shape of the plans Spark runs."""

from __future__ import annotations

import importlib
import pkgutil

import pytest
from pyspark.sql import functions as F

import avlkit.plans
from avlkit.operators import areas, delays, journeys, stops
from avlkit.plans.common import R
from avlkit.tables import read_pings
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def pings_small(spark, sf_small):
    pings = read_pings(spark, sf_small).cache()
    yield pings
    pings.unpersist()


REPORTS = {
    "buses_per_area": lambda p: areas.buses_per_area(p),
    "stops_per_line": lambda p: stops.stops_per_line(p),
    "stop_visits_in_box": lambda p: stops.stop_visits_in_box(p, **R.box),
    "time_to_stop": lambda p: journeys.time_to_stop(p, R.line_id, R.travel_date, R.travel_stop_id),
    "delay_dates_per_line": lambda p: delays.delay_dates_per_line(p),
    "operator_delay": lambda p: delays.operator_delay(p),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_unchanged_by_doubling_and_shuffling(pings_small, name):
    report = REPORTS[name]
    base = rows_of_spark(report(pings_small))
    doubled = pings_small.unionByName(pings_small).repartition(7)
    assert rows_of_spark(report(doubled)) == base
    shuffled = pings_small.orderBy(F.xxhash64("ts_us", "stop_id", "line_id")).repartition(3)
    assert rows_of_spark(report(shuffled)) == base


def test_buses_at_stop_doubles(pings_small, spark, sf_mid):
    p = read_pings(spark, sf_mid)
    once = {r.line_id: r.pings for r in stops.buses_at_stop(p, R.date, R.hour, R.stop_id).collect()}
    twice = {r.line_id: r.pings for r in stops.buses_at_stop(p.unionByName(p), R.date, R.hour, R.stop_id).collect()}
    assert once and twice == {k: 2 * v for k, v in once.items()}


def test_visits_sum_to_viewport_points(spark, sf_mid):
    p = read_pings(spark, sf_mid)
    total = stops.stop_visits_in_box(p, **R.box).agg(F.sum("visits")).first()[0]
    assert total == stops.viewport_points(p, **R.viewport).count() > 0


def test_session_zone_does_not_matter(spark, sf_small):
    p = read_pings(spark, sf_small)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(rows_of_spark(areas.buses_per_area(p)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _plan_functions():
    out = []
    for mod in pkgutil.iter_modules(avlkit.plans.__path__):
        m = importlib.import_module(f"avlkit.plans.{mod.name}")
        for attr in dir(m):
            fn = getattr(m, attr)
            if (callable(fn) and getattr(fn, "__module__", "") == m.__name__ and not attr.startswith("_")
                    and attr.endswith(attr.lower()) and f"{attr.upper()}_SQL" in dir(m)):
                out.append(pytest.param(fn, id=f"{mod.name}.{attr}"))
    return out


# The others write tables or run in rounds.
LAZY = [p for p in _plan_functions()
        if p.id.split(".")[1] not in ("load_ping_table", "quarantine_bad_records", "write_daily_reports", "exact_duplicate_pings",
                                      "stop_reachability", "stop_network_components")]


@pytest.mark.parametrize("plan", LAZY)
def test_plans_run_no_python_and_no_action_while_building(spark, sf_small, plan):
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    df = plan(spark, sf_small)
    assert set(tracker.getJobIdsForGroup()) == jobs_before
    text = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_stored_table_prunes_date_partitions(spark, sf_small, scratch_dir):
    from avlkit.functions.localtime import add_local_time

    p = read_pings(spark, sf_small)
    add_local_time(p).write.partitionBy("local_date").parquet(f"{scratch_dir}/pings")
    stored = spark.read.parquet(f"{scratch_dir}/pings")
    report = stops.buses_at_stop(stored, R.date, R.hour, R.stop_id)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(local_date" in plan and "local_date#" in plan
    assert rows_of_spark(report) == rows_of_spark(stops.buses_at_stop(p, R.date, R.hour, R.stop_id))
