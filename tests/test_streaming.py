"""Streams over feed files: each file read once, keys deduplicated across micro-batches and restarts."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from avlkit.schema import PING_COLUMNS
from avlkit.streaming import ingest, queries, sinks
from avlkit.streaming.sources import read_ping_feed_stream
from tests.test_golden import GOLDEN_CSV

ROWS = GOLDEN_CSV.splitlines()
# The made-up golden reports spread over three feed files and one junk file.
FILES = {
    "a.csv": ROWS[0:2],
    "b.csv.1": ROWS[2:11],
    "sub/c.csv": ROWS[11:17],
    "notes.txt": ["not a feed file, ignored"],
}
BOX = {"min_lat": 53.3, "min_lon": -6.2, "max_lat": 53.5, "max_lon": -6.0}


def _stage(root: str, names: list[str]) -> None:
    for name in names:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(FILES[name]) + "\n")
        time.sleep(0.05)


def _run(df, out, ckpt):
    q = sinks.start_file_sink(df, out, ckpt)
    q.awaitTermination()


def test_feed_stream_reads_each_file_once(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    _stage(src, ["a.csv", "b.csv.1", "sub/c.csv", "notes.txt"])
    _run(read_ping_feed_stream(spark, src, max_files_per_trigger=1), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = spark.read.parquet(f"{scratch_dir}/out")
    assert got.count() == 17
    assert got.select("ts_us").distinct().count() == 17
    assert set(got.columns) >= set(PING_COLUMNS) | {"local_ts", "local_date", "local_hour"}


def test_stop_visits_once_across_batches_and_restart(spark, scratch_dir):
    src, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"

    def start():
        stream = read_ping_feed_stream(spark, src, max_files_per_trigger=1)
        _run(queries.stream_stop_visits(stream, **BOX), out, ckpt)

    _stage(src, ["a.csv", "b.csv.1"])
    start()
    _stage(src, ["sub/c.csv", "notes.txt"])
    start()
    got = sorted(((r.vehicle_journey_id, r.stop_id) for r in spark.read.parquet(out).collect()), key=str)
    assert got == sorted([(101, 20), (102, 20), (201, 20), (None, 20), (101, 60)], key=str)
    counts = spark.read.parquet(out).groupBy("vehicle_journey_id", "stop_id").count()
    assert counts.filter(F.col("count") > 1).count() == 0


def test_state_partitions_hold_over_a_restart_and_leave_the_session_alone(spark, scratch_dir):
    src, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    setting = spark.conf.get("spark.sql.shuffle.partitions")

    def start():
        visits = queries.live_hourly_visits_in_box(read_ping_feed_stream(spark, src), **BOX)
        return sinks.start_batch_folders(visits, out, ckpt, mode="complete")

    def partitions(query):
        assert spark.conf.get("spark.sql.shuffle.partitions") == setting
        query.awaitTermination()
        return [op["numShufflePartitions"] for p in query.recentProgress for op in p["stateOperators"]]

    _stage(src, ["a.csv", "b.csv.1"])
    with sinks.state_partitions(spark, 3):
        query = start()
    assert set(partitions(query)) == {3}
    _stage(src, ["sub/c.csv"])
    assert set(partitions(start())) == {3}
    assert sinks.read_latest_complete(spark, out).agg(F.sum("visits")).first()[0] == 5


def test_stream_buses_at_stop_is_stateless(spark, scratch_dir):
    import datetime as dt

    src = f"{scratch_dir}/in"
    _stage(src, ["a.csv", "b.csv.1", "sub/c.csv"])
    stream = read_ping_feed_stream(spark, src, max_files_per_trigger=1)
    _run(queries.stream_buses_at_stop(stream, dt.date(2013, 1, 15), 8, 20), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = sorted(r.ts_us for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    want = sorted(int(ROWS[i].split(",")[0]) for i in (1, 2, 4, 5, 7))
    assert got == want


def test_compacted_upserts_read_the_same(spark, scratch_dir):
    from avlkit.streaming.sinks import BATCH_COLUMN, compact_upserted, read_upserted

    path = f"{scratch_dir}/positions"
    # Made-up upsert batches: vehicle 1 moves twice, a late row for vehicle 2 arrives last.
    batches = [
        [(1, 100, 1.0), (2, 500, 2.0)],
        [(1, 200, 1.5)],
        [(3, 50, 3.0)],
        [(2, 400, 9.9), (1, 300, 1.7)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "vehicle_id INT, ts_us BIGINT, x DOUBLE").write.parquet(
            f"{path}/{BATCH_COLUMN}={i}")

    def current():
        return sorted(tuple(r) for r in read_upserted(spark, path, ["vehicle_id"], ["ts_us"]).collect())

    want = [(1, 300, 1.7), (2, 500, 2.0), (3, 50, 3.0)]
    assert current() == want
    assert compact_upserted(spark, path, ["vehicle_id"], ["ts_us"]) == 3
    assert current() == want
    spark.createDataFrame([(3, 60, 3.5)], "vehicle_id INT, ts_us BIGINT, x DOUBLE").write.parquet(
        f"{path}/{BATCH_COLUMN}=4")
    assert current() == [(1, 300, 1.7), (2, 500, 2.0), (3, 60, 3.5)]
    assert compact_upserted(spark, path, ["vehicle_id"], ["ts_us"]) == 4
    assert current() == [(1, 300, 1.7), (2, 500, 2.0), (3, 60, 3.5)]


def test_unfinished_batches_are_not_read(spark, scratch_dir):
    path = f"{scratch_dir}/counts"
    for i in range(3):
        spark.createDataFrame([(1, i)], "k INT, n INT").write.parquet(f"{path}/{sinks.BATCH_COLUMN}={i}")
    os.remove(f"{path}/{sinks.BATCH_COLUMN}=2/_SUCCESS")
    assert [tuple(r) for r in sinks.read_latest_complete(spark, path).collect()] == [(1, 1)]
    assert [tuple(r) for r in sinks.read_upserted(spark, path, ["k"]).collect()] == [(1, 1)]
    assert sorted(r.n for r in sinks.read_appended(spark, path).collect()) == [0, 1]


def test_sink_compacts_keyed_tables(spark, scratch_dir):
    path = f"{scratch_dir}/keyed"
    write = sinks.batch_folder_writer(path, keys=["k"], compact_every=2)
    for i in range(5):
        write(spark.createDataFrame([(i % 2, i)], "k INT, n INT"), i)
    assert sorted(os.listdir(f"{path}_snapshots")) == [f"{sinks.BATCH_COLUMN}=1", f"{sinks.BATCH_COLUMN}=3"]
    assert sorted(tuple(r) for r in sinks.read_upserted(spark, path, ["k"]).collect()) == [(0, 4), (1, 3)]


def test_ingest_keeps_every_record_over_a_restart(spark, scratch_dir):
    src, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    # Made-up bad records: too few fields, and a time beyond the calendar.
    bad = ["1,2,3", ",".join(["999999999999999999", *ROWS[0].split(",")[1:]])]
    for name, rows in (("a.csv", [*ROWS[:2], bad[0]]), ("b.csv", [*ROWS[2:5], bad[1]])):
        os.makedirs(src, exist_ok=True)
        with open(f"{src}/{name}", "w", encoding="utf-8") as out:
            out.write("\n".join(rows) + "\n")
        for _ in range(2):  # the second start finds nothing new
            ingest.start_ingest(spark, src, table, ckpt).awaitTermination()
    pings = ingest.read_ingested_pings(spark, table)
    quarantine = ingest.read_ingested_quarantine(spark, table)
    assert pings.count() + quarantine.count() == 7
    assert {int(r.split(",")[0]) for r in ROWS[:5]} <= {r.ts_us for r in pings.select("ts_us").collect()}
    assert bad[0] in {r.record for r in quarantine.select("record").collect()}
