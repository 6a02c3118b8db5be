"""Feed quality on the typed ping table: exact repeats and a per-day profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE
from avlkit.functions.localtime import local_date_of
from avlkit.schema import PING_COLUMNS


def exact_duplicate_pings(pings: DataFrame) -> DataFrame:
    """Rows occurring more than once (all fifteen columns equal, null equal to null), with their copies.

    Grouping treats nulls as equal keys; Spark counts partially per task before the
    shuffle, so a row repeated many times shuffles one partial count per task.
    """
    return (
        pings.groupBy(*PING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def distinct_pings(pings: DataFrame) -> DataFrame:
    """The ping table with each distinct row kept once."""
    return pings.select(*PING_COLUMNS).distinct()


def ping_quality_profile(pings: DataFrame, max_delay: int = 7200,
                         zone: str = SERVICE_ZONE) -> DataFrame:
    """Per local date: rows, nulls per key column, exact repeats, absurd delays and day mismatches.

    Rows are first grouped on all fifteen columns (one shuffle, counted partially per
    task); the per-date figures are then weighted sums over the distinct rows, so
    ``repeats = rows - distinct rows`` needs no second pass over the pings.
    """
    copies = pings.groupBy(*PING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(cond) -> F.Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    ld = local_date_of("ts_us", zone)
    return (
        copies.withColumn("local_date", ld)
        .groupBy("local_date")
        .agg(
            F.sum(n).cast("bigint").alias("rows"),
            weighted(F.col("line_id").isNull()).alias("null_line"),
            weighted(F.col("vehicle_journey_id").isNull()).alias("null_journey"),
            weighted(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("null_position"),
            weighted(F.col("delay").isNull()).alias("null_delay"),
            weighted(F.col("stop_id").isNull()).alias("null_stop"),
            (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeats"),
            weighted(F.abs(F.col("delay")) > F.lit(max_delay)).alias("odd_delay"),
            weighted(F.col("time_frame").isNotNull()
                     & (F.col("time_frame") != F.col("local_date"))).alias("day_mismatch"),
        )
    )
