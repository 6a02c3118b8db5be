"""Minutes from journey start to arrival at each stop: learned from earlier runs, predicted for later ones.

The model has two small lookup tables, each fitted in one pass over the labels:

* ``stops``: the mean minutes to a stop per (line, direction, stop), with fallbacks
  to (line, stop), to the stop and to all training labels;
* ``hours``: how much slower or faster runs of a line and direction are when they start
  in a given local hour, as the ratio of their actual minutes to the stop means,
  shrunk towards 1 when few labels support it.

A prediction is the most specific stop mean times the hour factor. Predicting is
equality joins on tables as small as the route network times 24 hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.config import BASELINE_CUTOFF, SERVICE_ZONE, shared_dir
from avlkit.functions.localtime import local_hour_of
from avlkit.operators.journeys import RUN, run_stop_rows

LEVELS = [("line_id", "direction", "stop_id"), ("line_id", "stop_id"), ("stop_id",), ()]
HOUR_KEY = ["line_id", "direction", "start_hour"]


def arrival_labels(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Per (run, stop): minutes from the run's first report to its arrival, with line, direction, start hour.

    All from one pass over the pings (``run_stop_rows``).
    """
    return (
        run_stop_rows(pings)
        .filter(F.col("arrive_us").isNotNull())
        .select(*RUN, "stop_id", F.col("run_dir_line").alias("line_id"),
                F.col("run_direction").alias("direction"),
                local_hour_of("run_start_us", zone).alias("start_hour"),
                ((F.col("arrive_us") - F.col("run_start_us")) / F.lit(60_000_000.0)).alias("actual_minutes"))
    )


def _stop_means(labels: DataFrame) -> DataFrame:
    """Mean minutes per group of every level, rolled up from the sums of the finest one."""
    finest = labels.groupBy(*LEVELS[0]).agg(F.sum("actual_minutes").alias("_s"), F.count("actual_minutes").alias("_n"))
    # Each level drops the last of these columns, which sets one more bit of the grouping's number.
    return (
        finest.rollup("stop_id", "line_id", "direction")
        .agg(F.log2(F.grouping_id() + 1).cast("int").alias("level"), (F.sum("_s") / F.sum("_n")).alias("minutes"))
        .select("level", "line_id", "direction", "stop_id", "minutes")
    )


def _with_base(labels: DataFrame, stops: DataFrame) -> DataFrame:
    """Adds ``base``: the most specific stop mean known for the label's line, direction and stop."""
    out = labels
    fallbacks = []
    for level, keys in enumerate(LEVELS):
        rows = stops.filter(F.col("level") == level)
        if not keys:
            fallbacks.append(rows.select("minutes").scalar())
            continue
        m = rows.select(*[F.col(k).alias(f"_k{level}_{k}") for k in keys], F.col("minutes").alias(f"_m{level}"))
        out = out.join(m, [F.col(k) == F.col(f"_k{level}_{k}") for k in keys], "left")
        fallbacks.append(F.col(f"_m{level}"))
    keep = [c for c in labels.columns]
    return out.select(*keep, F.coalesce(*fallbacks).alias("base"))


def fit_stop_eta(labels: DataFrame, stops_path: str, hours_path: str, shrink: float = 20.0) -> None:
    """Fit both tables on ``labels`` and save them."""
    stops = _stop_means(labels)
    stops.write.mode("overwrite").parquet(stops_path)
    stops = labels.sparkSession.read.parquet(stops_path)
    hours = (
        _with_base(labels, stops)
        .groupBy(*HOUR_KEY)
        .agg(F.sum("actual_minutes").alias("_a"), F.sum("base").alias("_b"), F.count(F.lit(1)).alias("_n"))
        .select(*HOUR_KEY,
                # Runs seen only where they start have no minutes to compare.
                ((F.when(F.col("_b") > 0, F.col("_a") / F.col("_b")).otherwise(1.0) * F.col("_n") + F.lit(shrink))
                 / (F.col("_n") + F.lit(shrink))).alias("factor"))
    )
    hours.write.mode("overwrite").parquet(hours_path)


def predict_stop_eta(stops: DataFrame, hours: DataFrame, labels: DataFrame) -> DataFrame:
    """Predicted minutes for each labelled (run, stop)."""
    h = hours.select(*[F.col(k).alias(f"_h_{k}") for k in HOUR_KEY], "factor")
    based = _with_base(labels, stops)
    joined = based.join(h, [F.col(k) == F.col(f"_h_{k}") for k in HOUR_KEY], "left")
    return joined.select(*RUN, "stop_id", "actual_minutes",
                         (F.col("base") * F.coalesce("factor", F.lit(1.0))).alias("predicted_minutes"))


def eta_model(pings: DataFrame, model_path: str, cutoff: dt.date = BASELINE_CUTOFF,
              zone: str = SERVICE_ZONE) -> DataFrame:
    """Fit on runs before ``cutoff``, save the model under ``model_path``, predict runs from the cutoff on.

    Only runs with a known line are predicted. The labels are stored in the shared folder, as
    fitting and predicting read them several times and the pings only once.
    """
    shared_dir(pings.sparkSession)
    labels = arrival_labels(pings, zone).checkpoint()
    before = F.col("time_frame") < F.lit(cutoff)
    stops_path, hours_path = f"{model_path}/stops", f"{model_path}/hours"
    fit_stop_eta(labels.filter(before), stops_path, hours_path)
    spark = pings.sparkSession
    later = labels.filter(~before & F.col("line_id").isNotNull())
    return predict_stop_eta(spark.read.parquet(stops_path), spark.read.parquet(hours_path), later)
