"""Merging deliveries into stored tables: no repeats, replays change nothing, any split gives one answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from avlkit.functions.localtime import add_local_time
from avlkit.plans.maintenance import merge_new_pings, read_stop_arrivals, upsert_stop_arrivals
from avlkit.schema import PING_COLUMNS, PING_SCHEMA
from avlkit.tables import read_pings


def _split(pings, parts: int, salt: int):
    """Overlapping deliveries: each row goes to its bucket, one row in seven also to the next."""
    h = F.pmod(F.xxhash64(*PING_COLUMNS, F.lit(salt)), F.lit(parts))
    extra = F.pmod(F.xxhash64(F.lit(salt), *PING_COLUMNS), F.lit(7)) == 0
    return [pings.filter((h == i) | ((h == (i + parts - 1) % parts) & extra)) for i in range(parts)]


def test_merge_new_pings(spark, sf_small, scratch_dir):
    pings = read_pings(spark, sf_small)
    table = f"{scratch_dir}/pings"
    batches = _split(pings, 3, 1)
    counts = [merge_new_pings(table, b) for b in batches]
    assert merge_new_pings(table, batches[1]) == 0
    stored = spark.read.parquet(table).select(*PING_COLUMNS)
    distinct = pings.distinct()
    assert sum(counts) == distinct.count() == stored.count()
    assert stored.exceptAll(distinct).count() == 0 and distinct.exceptAll(stored).count() == 0


def test_deliveries_with_any_time_are_merged_by_date(spark, scratch_dir):
    # Made-up reports: usual times, none at all, before 1970, and far beyond the year 9999.
    day = 86_400_000_000
    times = [15_700 * day, 15_700 * day + 1, 15_701 * day, None, -5 * day, 4_000_000 * day]
    schema = PING_SCHEMA
    rows = [tuple(t if f.name == "ts_us" else 1 if f.name == "at_stop" else 7 if f.name in ("vehicle_journey_id", "stop_id") else None
                  for f in schema) for t in times]
    table, arrivals = f"{scratch_dir}/pings", f"{scratch_dir}/arrivals"
    assert merge_new_pings(table, spark.createDataFrame(rows[:1] * 2, schema)) == 1
    assert merge_new_pings(table, spark.createDataFrame(rows, schema)) == 5
    assert merge_new_pings(table, spark.createDataFrame(rows, schema)) == 0
    assert merge_new_pings(table, spark.createDataFrame([], schema)) == 0
    assert upsert_stop_arrivals(arrivals, spark.createDataFrame(rows, schema)) == 6
    assert upsert_stop_arrivals(arrivals, spark.createDataFrame(rows, schema)) == 0


def _expected_arrivals(pings):
    rows = (
        add_local_time(pings)
        .filter((F.col("at_stop") == 1) & F.col("vehicle_journey_id").isNotNull() & F.col("stop_id").isNotNull())
        .select(*PING_COLUMNS, "local_date").distinct()
    )
    first = F.min(F.struct("ts_us", F.col("line_id").isNull().alias("n"), "line_id"))
    return rows.groupBy("vehicle_journey_id", "local_date", "stop_id").agg(
        first["line_id"].alias("line_id"), F.min("ts_us").alias("first_us"),
        F.max("ts_us").alias("last_us"), F.count(F.lit(1)).alias("pings"))


@pytest.mark.parametrize("parts, salt", [(2, 3), (4, 5)])
def test_upsert_stop_arrivals_split_and_replay(spark, sf_small, scratch_dir, parts, salt):
    pings = read_pings(spark, sf_small)
    root = f"{scratch_dir}/arrivals"
    batches = _split(pings, parts, salt)
    for b in batches:
        upsert_stop_arrivals(root, b)
    assert upsert_stop_arrivals(root, batches[0]) == 0
    got = read_stop_arrivals(spark, root)
    want = _expected_arrivals(pings).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("merge, folder", [(merge_new_pings, ""), (upsert_stop_arrivals, "/seen"), (upsert_stop_arrivals, "/arrivals")])
def test_a_merge_writes_few_files_for_each_date(spark, sf_small, scratch_dir, merge, folder):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        merge(f"{scratch_dir}/table", read_pings(spark, sf_small))
    finally:
        spark.conf.unset(setting)
    stored = spark.read.parquet(f"{scratch_dir}/table{folder}")
    assert len(stored.inputFiles()) == stored.select("local_date").distinct().count()
