"""The raw feed: reading files, cleaning, parsing, quarantine and the rerunnable load."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from avlkit.schema import PING_COLUMNS
from avlkit.sources import feed, load

GOOD = "1358237100000000,1,0,00010001,2013-01-15,101,D1,0,-6.1,53.4,120,1001,9001,20,1"


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "gw/avl.20130115.csv", i + 1, v) for i, v in enumerate(rows)],
        "line_uid BIGINT, file_path STRING, line_no INT, value STRING",
    )


def test_dirty_records(spark):
    # Variants of one made-up report, each damaged in one way.
    rows = [
        GOOD.replace(",20,1", ",null,1"),
        ",".join(GOOD.split(",")[:3]),
        GOOD + ",7",
        GOOD.replace(",101,", ",101.0,"),
        "﻿" + GOOD + "é",
        GOOD + " " + GOOD,
        "   ",
        "",
    ]
    recs = feed.clean_feed_records(_lines(spark, rows))
    got = {(r.line_no, r.piece): r.record for r in recs.collect()}
    assert got[(5, 1)] == GOOD
    assert got[(6, 1)] == GOOD and got[(6, 2)] == GOOD
    assert (7, 1) not in got and (8, 1) not in got
    parsed = {(r.line_no, r.piece): r for r in feed.parse_feed_records(recs).collect()}
    assert parsed[(1, 1)].stop_id is None and parsed[(1, 1)].corrupt and parsed[(1, 1)].at_stop == 1
    assert parsed[(2, 1)].corrupt and parsed[(2, 1)].journey_id is None and parsed[(2, 1)].direction == 0
    assert parsed[(3, 1)].corrupt and parsed[(3, 1)].at_stop == 1
    assert parsed[(4, 1)].corrupt and parsed[(4, 1)].vehicle_journey_id is None
    assert not parsed[(5, 1)].corrupt and parsed[(5, 1)].vehicle_journey_id == 101
    reasons = {(r.line_no, r.piece): r.reason for r in feed.quarantine_bad_records(_lines(spark, rows)).collect()}
    assert reasons == {(1, 1): "bad_field", (2, 1): "too_few_fields", (3, 1): "too_many_fields",
                       (4, 1): "bad_field"}


def test_every_record_lands_once(spark, sf_mid):
    lines = spark.read.parquet(os.path.join(sf_mid, "feed_lines.parquet"))
    recs = feed.clean_feed_records(lines)
    good, bad = feed.split_good_and_quarantine(feed.parse_records(recs))
    keys = ["file_path", "line_no", "piece"]
    total = recs.count()
    assert good.count() + bad.count() == total
    assert good.select(*keys).union(bad.select(*keys)).distinct().count() == total


def test_load_is_rerunnable(spark, sf_mid, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf_mid, "feed_lines.parquet"))
    pings_path, quarantine_path = f"{scratch_dir}/pings", f"{scratch_dir}/quarantine"
    first = sorted((tuple(r) for r in load.load_feed(lines, pings_path, quarantine_path).collect()), key=str)
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64(*PING_COLUMNS, "local_ts", "local_date").cast("decimal(38,0)"))]
    before = tuple(spark.read.parquet(pings_path).agg(*digest).first())
    second = sorted((tuple(r) for r in load.load_feed(lines, pings_path, quarantine_path).collect()), key=str)
    table2 = spark.read.parquet(pings_path)
    assert first == second
    assert tuple(table2.agg(*digest).first()) == before
    assert before[0] == feed.good_feed_pings(lines).count()
    written = {r.local_date: r["count"] for r in table2.groupBy("local_date").count().collect()}
    assert written == {d: p for d, p, _ in first if p}
    assert set(table2.columns) >= set(PING_COLUMNS) | {"local_ts", "local_date", "local_hour"}


def _write_feed_files(lines_pdf, root):
    for path, group in lines_pdf.sort_values("line_no").groupby("file_path"):
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as out:
            for v in group["value"]:
                out.write(v + "\n")


def test_read_ping_files_matches_record_parser(spark, sf_mid, scratch_dir):
    lines_pdf = pq.read_table(os.path.join(sf_mid, "feed_lines.parquet")).to_pandas()
    _write_feed_files(lines_pdf, scratch_dir)
    typed = feed.read_ping_files(spark, scratch_dir)
    assert set(typed.columns) == set(PING_COLUMNS) | {"corrupt_record"}
    ascii_fields = ~(F.col("line_id").rlike(r"[^\x00-\x7F]") | F.col("journey_id").rlike(r"[^\x00-\x7F]")
                     | F.col("operator").rlike(r"[^\x00-\x7F]"))
    clean = typed.filter(F.col("corrupt_record").isNull()).filter(F.coalesce(ascii_fields, F.lit(True)))
    clean = clean.select(*PING_COLUMNS)
    # Lines holding one record with no non-ASCII text, apart from a leading byte-order
    # mark or a trailing carriage return, parse the same way in both readers.
    lines = spark.createDataFrame(lines_pdf)
    bare = F.regexp_replace("value", "^\ufeff|\r$", "")
    single = feed.parse_records(feed.clean_feed_records(
        lines.filter(~bare.rlike(r"[^\x00-\x7F]") & ~F.trim(bare).rlike(r"\s"))))
    expected = single.filter(~F.col("corrupt")).select(*PING_COLUMNS)
    assert clean.exceptAll(expected).count() == 0
    assert expected.exceptAll(clean).count() == 0
    n_nonblank = sum(1 for v in lines_pdf[lines_pdf.file_path.str.contains(r"\.csv")]["value"]
                     if v.removeprefix("\ufeff").removesuffix("\r"))
    assert typed.count() == n_nonblank


@pytest.mark.parametrize("block", [1, 3, 65_536])
def test_late_records_independent_of_block_size(spark, sf_mid, block):
    lines = spark.read.parquet(os.path.join(sf_mid, "feed_lines.parquet"))
    base = feed.late_feed_records(lines)
    other = feed.late_feed_records(lines, block_lines=block)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_late_and_corrected_files_leave_other_files_alone(spark, scratch_dir):
    # Made-up deliveries: b.csv comes late for a date that a.csv filled, then a.csv without its bad record.
    paths = f"{scratch_dir}/pings", f"{scratch_dir}/quarantine"

    def deliver(name, *values):
        rows = [(name, n, value) for n, value in enumerate(values, 1)]
        load.load_feed(spark.createDataFrame(rows, "file_path STRING, line_no INT, value STRING"), *paths)
        bad = spark.read.parquet(paths[1]).filter("reason IS NOT NULL").collect()
        return spark.read.parquet(paths[0]).count(), sorted(r.file_path for r in bad)

    assert deliver("gw/a.csv", GOOD, GOOD, "no,time") == (2, ["gw/a.csv"])
    assert deliver("gw/b.csv", GOOD, "no,time") == (3, ["gw/a.csv", "gw/b.csv"])
    assert deliver("gw/a.csv", GOOD) == (2, ["gw/b.csv"])


def test_files_on_disk_keep_every_line(spark, scratch_dir):
    # Made-up files: an early report after a late one, white space, and a very wide line.
    folder = os.path.join(scratch_dir, "gw")
    os.makedirs(folder)
    later = GOOD.replace("1358237100000000", "1358237200000000")
    with open(f"{folder}/avl.csv", "w", encoding="utf-8") as out:
        out.write("﻿" + later + "\r\n" + GOOD + "\n   \n\n" + "," * 21_000 + "\n")
    rows = feed.read_ping_files(spark, scratch_dir).collect()
    assert len(rows) == 4 and sorted(len(r.corrupt_record or "") for r in rows) == [0, 0, 3, 21_000]
    lines = feed.read_feed_lines(spark, scratch_dir)
    assert [(r.file_path, r.line_no) for r in lines.orderBy("line_no").collect()] == [("gw/avl.csv", n) for n in range(1, 6)]
    assert [(r.line_no, r.behind_us) for r in feed.late_feed_records(lines).collect()] == [(2, 100_000_000)]
    assert feed.feed_file_audit(lines).first()["good"] == 2


def test_only_the_first_line_loses_a_byte_order_mark(spark, scratch_dir):
    # A made-up file of two joined ones: the second mark is in its third line.
    with open(f"{scratch_dir}/avl.csv", "w", encoding="utf-8", newline="") as out:
        out.write("\ufeffa\r\n\r\n\ufeffb\n\ufeff")
    lines = feed.read_feed_lines(spark, scratch_dir).orderBy("line_no").collect()
    assert [r.value for r in lines] == ["a", "", "\ufeffb", "\ufeff"]


def test_loads_keep_bad_records_of_other_files(spark, scratch_dir):
    # Made-up deliveries with one undated record each.
    paths = f"{scratch_dir}/pings", f"{scratch_dir}/quarantine"
    for name in ("gw/a.csv", "gw/b.csv", "gw/b.csv"):
        rows = spark.createDataFrame([(name, 1, "no,time"), (name, 2, GOOD)], "file_path STRING, line_no INT, value STRING")
        load.load_feed(rows, *paths)
    assert sorted(r.file_path for r in spark.read.parquet(paths[1]).collect()) == ["gw/a.csv", "gw/b.csv"]
