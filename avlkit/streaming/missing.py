"""Tells while the day runs which planned stops no bus has reached in time.

Each micro-batch keeps three small tables in folders of its own: the arrivals that it
brought, how far the stream's clock has come, and the stops that it reports. A batch that runs
again after a failure reads only what earlier batches left and writes its folders anew, so
every missed stop is reported once, also over a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from avlkit.streaming.sinks import BATCH_COLUMN, read_appended

COLUMNS = ["stop_time_id", "service_date", "vehicle_journey_id", "line_id", "stop_id", "scheduled_at"]
STOP = ["service_date", "vehicle_journey_id", "stop_id"]
BEFORE_ALL_US = -(2**62)


def start_missing_buses(pings: DataFrame, timetable: DataFrame, path: str, checkpoint: str, *, wait_minutes: int = 10,
                        lateness_s: int = 60, available_now: bool = True) -> StreamingQuery:
    """Report the planned stops that no bus has reached ``wait_minutes`` after the planned time.

    The clock is the newest report so far, less ``lateness_s`` for those still on their way;
    reports older than the clock are ignored. ``read_missing_buses`` reads what was reported.
    """
    due = F.unix_micros("scheduled_at") + wait_minutes * 60_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{path}/clock/{BATCH_COLUMN}={batch_id - 1}").first()[0] if batch_id else BEFORE_ALL_US
        here = f"{BATCH_COLUMN}={batch_id}"
        newest = F.greatest(F.max("ts_us") - lateness_s * 1_000_000, F.lit(before)).alias("clock_us")
        batch.agg(newest).write.mode("overwrite").parquet(f"{path}/clock/{here}")
        clock = spark.read.parquet(f"{path}/clock/{here}").first()[0]

        arrived = batch.filter((F.col("at_stop") == 1) & (F.col("ts_us") >= before)).groupBy(
            F.col("time_frame").alias("service_date"), "vehicle_journey_id", "stop_id").agg(F.min("ts_us").alias("arrived_us")).dropna()
        arrived.write.mode("overwrite").partitionBy("service_date").parquet(f"{path}/arrivals/{here}")
        schema = "vehicle_journey_id long, stop_id int, arrived_us long, service_date date"
        folders = [f"{path}/arrivals/{BATCH_COLUMN}={i}" for i in range(batch_id + 1)]
        known = spark.read.schema(schema).option("basePath", f"{path}/arrivals").parquet(*folders)
        known = known.groupBy(*STOP).agg(F.min("arrived_us").alias("arrived_us"))
        judged = timetable.withColumn("_due", due).filter((F.col("_due") >= before) & (F.col("_due") < clock))
        unserved = judged.join(known, STOP, "left").filter("arrived_us IS NULL OR arrived_us > _due")
        unserved.select(*COLUMNS).write.mode("overwrite").parquet(f"{path}/missing/{here}")

    query = pings.select("ts_us", "time_frame", "vehicle_journey_id", "stop_id", "at_stop").writeStream.foreachBatch(write)
    query = query.option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()


def read_missing_buses(spark: SparkSession, path: str) -> DataFrame:
    """All planned stops reported so far."""
    return read_appended(spark, f"{path}/missing")
