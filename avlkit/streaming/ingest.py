"""Continuous ingest of delivered feed files into stored pings and a quarantine.

One stream reads each file once and writes both, in one commit per micro-batch: after a
stop or a lost machine they always agree on what has been read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from avlkit.config import SERVICE_ZONE
from avlkit.schema import LOCAL_TIME_COLUMNS, PING_COLUMNS
from avlkit.streaming.queries import feed_stream_records, ingest_rows
from avlkit.streaming.sinks import start_file_sink
from avlkit.streaming.sources import read_feed_stream


def start_ingest(spark: SparkSession, feed_root: str, table: str, checkpoint: str, *, zone: str = SERVICE_ZONE,
                 max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Read the feed files arriving under ``feed_root`` into ``table``, partitioned by verdict and local date."""
    records = feed_stream_records(read_feed_stream(spark, feed_root, max_files_per_trigger))
    return start_file_sink(ingest_rows(records, zone), table, checkpoint, partition_by=["verdict", "local_date"],
                           available_now=available_now)


def read_ingested_pings(spark: SparkSession, table: str) -> DataFrame:
    """The good records as pings with local time."""
    rows = spark.read.parquet(table).filter(F.col("verdict") == "good")
    return rows.withColumn("local_date", F.col("local_date").cast("date")).select(*PING_COLUMNS, *LOCAL_TIME_COLUMNS)


def read_ingested_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The bad records with their text and the reason."""
    rows = spark.read.parquet(table).filter(F.col("verdict") == "bad")
    return rows.select("file_path", "piece", "record", "reason", "ts_us")
