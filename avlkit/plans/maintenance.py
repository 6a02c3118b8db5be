"""Keeping stored tables current as new deliveries arrive.

``merge_new_pings`` inserts only ping rows the table does not hold yet; the table is
stored by local date, and a delivery is compared only with the dates it holds.
``upsert_stop_arrivals`` maintains a keyed table of stop arrivals with the earliest
arrival winning, touching only the local dates of the delivery. Both are idempotent:
merging a delivery a second time changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from avlkit.config import SERVICE_ZONE, shared_dir
from avlkit.functions.localtime import local_date_of
from avlkit.schema import PING_COLUMNS, PING_SCHEMA

DATED_PINGS = T.StructType([*PING_SCHEMA, T.StructField("local_date", T.DateType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _same_row(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = left[cols[0]].eqNullSafe(right[cols[0]])
    for c in cols[1:]:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _dates_of(rows: DataFrame) -> list[int | None]:
    """The rows' local dates as days since 1970, which also hold dates that Python's calendar cannot."""
    return [r.day for r in rows.select(F.unix_date("local_date").alias("day")).distinct().collect()]


def _stored_on(spark: SparkSession, path: str, days: list[int | None]) -> DataFrame:
    """Stored pings of the given local dates; folders of other dates are not read."""
    day = F.unix_date("local_date")
    known = day.isin([d for d in days if d is not None])
    stored = spark.read.schema(DATED_PINGS).parquet(path)
    return stored.filter(known | day.isNull() if None in days else known)


def _in_date_order(rows: DataFrame) -> DataFrame:
    """The rows ready to be written by local date: each date lies in as few tasks, and so files, as its size asks for."""
    return rows.hint("rebalance", "local_date").sortWithinPartitions("local_date", *[c for c in ("ts_us",) if c in rows.columns])


def merge_new_pings(table_path: str, delivery: DataFrame, zone: str = SERVICE_ZONE) -> int:
    """Insert the delivery's distinct rows that the stored table does not hold; return how many.

    Rows compare on all fifteen columns with null equal to null. Stored rows are never
    changed or removed, so the table always holds each distinct row once. It is stored by
    local date in ``zone``, and only the delivery's own dates are compared: a single late
    row adds its date, not all dates since.
    """
    spark = delivery.sparkSession
    shared_dir(spark)
    new = delivery.select(*PING_COLUMNS).distinct().withColumn("local_date", local_date_of("ts_us", zone))
    if _exists(spark, table_path):
        new = new.checkpoint(eager=True)
        stored = _stored_on(spark, table_path, _dates_of(new))
        new = new.join(stored, _same_row(new, stored, DATED_PINGS.names), "left_anti")
    new = new.checkpoint(eager=True)
    inserted = new.count()
    if inserted:
        _in_date_order(new).write.mode("append").partitionBy("local_date").parquet(table_path)
    return inserted


ARRIVAL_KEY = ["vehicle_journey_id", "local_date", "stop_id"]


def _arrival_rows(pings: DataFrame, zone: str) -> DataFrame:
    return (
        pings.filter((F.col("at_stop") == 1) & F.col("vehicle_journey_id").isNotNull()
                     & F.col("stop_id").isNotNull())
        .select(*PING_COLUMNS)
        .withColumn("local_date", local_date_of("ts_us", zone))
    )


def _arrival_aggregate(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("ts_us", F.col("line_id").isNull().alias("_ln"), "line_id"))
    return rows.groupBy(*ARRIVAL_KEY).agg(
        first.alias("_first"), F.max("ts_us").alias("last_us"), F.count(F.lit(1)).alias("pings"))


def upsert_stop_arrivals(table_root: str, delivery: DataFrame, zone: str = SERVICE_ZONE) -> int:
    """Merge a delivery into the stop-arrival table keyed by (journey, local date, stop).

    ``table_root/seen`` keeps each distinct at-stop row once, stored by local date, so
    a row delivered again is never counted twice. The arrivals of every local date the
    delivery touches are then recomputed from ``seen`` and replace those dates in
    ``table_root/arrivals``: per key the earliest and latest time, the distinct at-stop
    rows, and the line of the earliest ping (ties: smallest line, nulls last). Because
    arrivals always derive from ``seen``, a run that stops half-way is repaired by
    running it again. Returns the number of new distinct at-stop rows.
    """
    spark = delivery.sparkSession
    seen_path, arrivals_path = f"{table_root}/seen", f"{table_root}/arrivals"
    rows = _arrival_rows(delivery, zone)
    shared_dir(spark)
    days = _dates_of(rows)
    if not days:
        return 0
    rows = rows.distinct()
    if _exists(spark, seen_path):
        stored = _stored_on(spark, seen_path, days)
        rows = rows.join(stored, _same_row(rows, stored, DATED_PINGS.names), "left_anti")
    rows = rows.checkpoint(eager=True)
    added = rows.count()
    if added:
        _in_date_order(rows).write.mode("append") \
            .partitionBy("local_date").parquet(seen_path)
    touched = _stored_on(spark, seen_path, days)
    merged = _arrival_aggregate(touched).select(
        *ARRIVAL_KEY, F.col("_first.line_id").alias("line_id"), F.col("_first.ts_us").alias("first_us"),
        "last_us", "pings",
    )
    (
        _in_date_order(merged)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("local_date").parquet(arrivals_path)
    )
    return added


def read_stop_arrivals(spark: SparkSession, table_root: str) -> DataFrame:
    """The current stop-arrival table."""
    return spark.read.parquet(f"{table_root}/arrivals").select(
        "vehicle_journey_id", "local_date", "stop_id", "line_id", "first_us", "last_us", "pings")
