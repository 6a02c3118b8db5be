"""Batch load of the raw feed into a ping table partitioned by local date.

The job cleans, parses and validates the feed once, keeps that result for its three
uses (good rows, quarantine, counts), and writes both tables with dynamic partition
overwrite: only what the loaded files brought before is replaced. A late file adds to a
date that others have filled, and running the job again on the same input leaves both
tables unchanged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE, fresh_subdir
from avlkit.functions.localtime import add_local_time, local_date_of
from avlkit.schema import LOCAL_TIME_COLUMNS, PING_COLUMNS
from avlkit.sources.feed import clean_feed_records, parse_records, quarantine_reason


def _write_by(keys: list[str], df: DataFrame, path: str) -> None:
    """Dynamic partition overwrite by local date and source file.

    No shuffle: each task sorts its rows by the keys and writes one file per value it
    holds, so a busy date is spread over many tasks instead of one.
    """
    (
        df.sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def load_feed(feed_lines: DataFrame, pings_path: str, quarantine_path: str,
              zone: str = SERVICE_ZONE) -> DataFrame:
    """Load raw feed lines into the ping table and the quarantine; return counts per local date.

    The ping table holds every good record with the fifteen ping columns and
    ``local_ts``, ``local_date``, ``local_hour``, filed under local date and source file.
    The quarantine holds every bad record with its cleaned text and reason, filed under its
    source file. A file without bad records has one row there, with a null reason: it takes
    the place of what an earlier, faulty delivery of the file left. Returned: one row per local date with written pings and
    quarantined records; quarantined records without a timestamp form one row with a
    null date and 0 pings.
    """
    parsed = (
        parse_records(clean_feed_records(feed_lines))
        .withColumn("reason", quarantine_reason())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        good = add_local_time(parsed.filter(F.col("reason").isNull()), zone).withColumn("source_file", F.col("file_path"))
        _write_by(["local_date", "source_file"], good.select(*PING_COLUMNS, *LOCAL_TIME_COLUMNS, "source_file"), pings_path)
        bad = parsed.filter(F.col("reason").isNotNull()).select(
            "file_path", "line_no", "piece", "record", "reason", "ts_us",
            local_date_of("ts_us", zone).alias("local_date"), F.col("file_path").alias("source_file"),
        )
        faultless = parsed.groupBy("file_path").agg(F.count("reason").alias("_bad")).filter("_bad = 0")
        faultless = faultless.select("file_path", F.col("file_path").alias("source_file"))
        _write_by(["source_file"], bad.unionByName(faultless, allowMissingColumns=True), quarantine_path)
        counts = (
            parsed.groupBy(local_date_of("ts_us", zone).alias("local_date"))
            .agg(F.count_if(F.col("reason").isNull()).alias("pings"),
                 F.count_if(F.col("reason").isNotNull()).alias("corrupt"))
        )
        counts_path = fresh_subdir(feed_lines.sparkSession, "load-counts")
        counts.write.parquet(counts_path)
    finally:
        parsed.unpersist()
    return feed_lines.sparkSession.read.schema(counts.schema).parquet(counts_path)
