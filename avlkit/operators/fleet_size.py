"""How many different vehicles each line used, from small daily summaries that can be added up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE
from avlkit.functions.localtime import ensure_local_time

# A sketch has 2 to the power of this many counters; the standard error is then 1.6 %.
SKETCH_BITS = 12


def store_daily_vehicles(pings: DataFrame, path: str, zone: str = SERVICE_ZONE) -> None:
    """Writes one sketch of the vehicles of each line and local date, 2 KB at most.

    Only the dates of these pings are written; summaries of other dates stay as they are.
    """
    known = ensure_local_time(pings, zone).filter("vehicle_id IS NOT NULL")
    sketches = known.groupBy("local_date", "line_id").agg(F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("local_date").parquet(path)


def distinct_vehicles(summaries: DataFrame, first_date: dt.date | None = None, last_date: dt.date | None = None) -> DataFrame:
    """The estimated number of different vehicles of each line from first_date to last_date, both included.

    Without a date the period is open at that end. A vehicle seen on several dates counts once.
    """
    if first_date:
        summaries = summaries.filter(F.col("local_date") >= F.lit(first_date))
    if last_date:
        summaries = summaries.filter(F.col("local_date") <= F.lit(last_date))
    return summaries.groupBy("line_id").agg(F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_est"))
