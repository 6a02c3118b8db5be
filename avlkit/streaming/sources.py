"""Streaming sources: ping files and raw feed files as they arrive in a folder.

File sources are replayable: the query's checkpoint records which files each
micro-batch read, so after a stop or a lost executor the same files are read again
into the same batches. ``max_files_per_trigger`` bounds the size of a micro-batch.

Spark's file source ignores files older than ``maxFileAge`` (default seven days)
relative to the newest file it has seen. Feed files may be delivered days late, so
the readers widen that limit: no delivered file is skipped for its age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from avlkit.config import SERVICE_ZONE
from avlkit.schema import PING_SCHEMA
from avlkit.sources.feed import FEED_FILE_GLOB
from avlkit.streaming.queries import feed_stream_records, ingest_good_pings

MAX_FILE_AGE = "1000000d"


def read_ping_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1,
                     schema: T.StructType = PING_SCHEMA) -> DataFrame:
    """Typed pings from Parquet files arriving under ``path``, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(path)
    )


def read_feed_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw lines of feed files (names containing '.csv') arriving anywhere under ``root``.

    Each file is read once. Line numbers are not known in a text stream; ``line_no``
    is null and records are keyed by file and piece only.
    """
    return (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", FEED_FILE_GLOB)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .text(root)
        .select(F.col("_metadata.file_path").alias("file_path"),
                F.lit(None).cast("int").alias("line_no"), "value")
    )


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Rows of any Parquet table whose files arrive under ``path`` (for example requests)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(path)
    )


def read_ping_feed_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 1,
                          zone: str = SERVICE_ZONE) -> DataFrame:
    """Typed pings with local time from raw feed files arriving under ``root``.

    Each new feed file is read once, cleaned (non-ASCII removed, split on whitespace),
    parsed with the fixed schema and validated; records that fail validation are left
    out here (``avlkit.streaming.queries.ingest_quarantine`` keeps them).
    """
    records = feed_stream_records(read_feed_stream(spark, root, max_files_per_trigger))
    return ingest_good_pings(records, zone)
