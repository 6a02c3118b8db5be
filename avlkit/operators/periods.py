"""Splits the days of each line into periods of steady delay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE
from avlkit.operators.delays import line_day_delay


def steady_periods(values: np.ndarray) -> np.ndarray:
    """For each value the number of its period, in the cheapest split into successive ones.

    A split costs the squared differences from the periods' means, and a penalty for each
    further period. The penalty grows with the day-to-day noise, so a noisy line needs a
    larger shift. Of equally cheap splits the one with the fewest, then earliest, changes counts.
    """
    n = len(values)
    penalty = np.log(n) * np.square(np.diff(values)).mean() if n > 1 else 0.0
    same = 1e-9 * max(np.square(values - values.mean()).sum(), 1e-12)  # rounding, not a difference
    cost, periods, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    cost[n] = -penalty
    for i in range(n - 1, -1, -1):
        rest = values[i:] - values[i]
        spread = np.cumsum(rest * rest) - np.cumsum(rest) ** 2 / np.arange(1, n - i + 1)
        total = spread + penalty + cost[i + 1 :]
        cheapest = np.flatnonzero(total <= total.min() + same)
        best = cheapest[periods[i + 1 :][cheapest].argmin()]
        cost[i], periods[i], end[i] = total[best], periods[i + 1 + best] + 1, i + 1 + best
    found, i = np.zeros(n, int), 0
    while i < n:
        found[i : end[i]] = i
        i = end[i]
    return found


def delay_change_points(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Per line and period of steady daily mean delay: its dates, days with a delay, and mean of their means."""
    day = F.struct("local_date", "avg_delay")
    days = line_day_delay(pings, zone).filter("avg_delay IS NOT NULL AND local_date IS NOT NULL")
    lines = days.groupBy("line_id").agg(F.array_sort(F.collect_list(day)).alias("days"))

    @F.pandas_udf("array<int>")
    def period(delays: pd.Series) -> pd.Series:
        return delays.map(steady_periods)

    rows = lines.select("line_id", F.explode(F.arrays_zip("days", period("days.avg_delay").alias("period"))).alias("d"))
    return rows.groupBy("line_id", F.col("d.period").alias("period")).agg(
        F.min("d.days.local_date").alias("first_date"), F.max("d.days.local_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"), F.avg("d.days.avg_delay").alias("mean_delay")).drop("period")
