"""Punctuality reports built on the ``delay`` column (seconds behind timetable).

Means skip null delays and count repeated rows each time. Aggregates are keyed by
line, operator or date; Spark aggregates partially inside each task before the
shuffle, so a dominant line (one line carries a tenth of all reports) shuffles one
partial row per task, not its reports. Comparisons against a global mean use a scalar
subquery; comparisons against a per-line mean join a per-line aggregate back, which
adaptive execution broadcasts when its measured size allows and splits by skew
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avlkit.config import SERVICE_ZONE
from avlkit.functions.lines import is_numbered_line
from avlkit.functions.localtime import ensure_local_time
from avlkit.schema import PING_COLUMNS


def global_avg_delay(pings: DataFrame) -> DataFrame:
    """One row: mean of the known delays over all pings (null if none)."""
    return pings.agg(F.avg("delay").alias("avg_delay"))


def line_day_delay(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Mean delay per line (exact text, null its own group) and local date."""
    return (
        ensure_local_time(pings, zone)
        .groupBy("line_id", "local_date")
        .agg(F.avg("delay").alias("avg_delay"))
    )


def numbered_lines(df: DataFrame) -> DataFrame:
    """Rows whose line id, trimmed, is a whole number above 0 (drops '0', '46A', '1.5' and null)."""
    return df.filter(is_numbered_line("line_id"))


def delay_dates_per_line(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Line-days of numbered lines whose mean delay is above the mean delay of all pings.

    The global mean includes every line ('0', lettered and null lines too); only the
    reported line-days are restricted to numbered lines. One pass over the pings gives
    the sum and count of delays per line-day; the global mean is the ratio of their
    totals (a window over that aggregate, which holds lines x dates rows), identical
    to the mean over all pings because the sums are exact integers.
    """
    days = (
        ensure_local_time(pings, zone)
        .groupBy("line_id", "local_date")
        .agg(F.sum("delay").alias("_sum"), F.count("delay").alias("_n"))
    )
    everything = Window.partitionBy()
    threshold = F.sum("_sum").over(everything) / F.sum("_n").over(everything)
    return (
        days.withColumns({"avg_delay": F.col("_sum") / F.col("_n"), "_global": threshold})
        .filter(is_numbered_line("line_id") & (F.col("avg_delay") > F.col("_global")))
        .select("line_id", "local_date", "avg_delay")
        .orderBy("line_id", "local_date")
    )


def operator_delay(pings: DataFrame) -> DataFrame:
    """Mean delay per operator (null its own row), lowest first, nulls first."""
    return (
        pings.groupBy("operator")
        .agg(F.avg("delay").alias("avg_delay"))
        .orderBy(F.col("avg_delay").asc_nulls_first(), F.col("operator").asc_nulls_first())
    )


def line_mean_delay(pings: DataFrame) -> DataFrame:
    """Mean delay and report count per line over all dates, lowest mean first."""
    return (
        pings.groupBy("line_id")
        .agg(F.avg("delay").alias("avg_delay"), F.count(F.lit(1)).alias("pings"))
        .orderBy(F.col("avg_delay").asc_nulls_first(), F.col("line_id").asc_nulls_first())
    )


def pings_above_line_mean(pings: DataFrame) -> DataFrame:
    """Reports whose delay is strictly above the mean delay of their own line.

    The per-line means are one small aggregate joined back on ``line_id``; pings with a
    null line or delay never qualify and are filtered before the join.
    """
    means = (
        pings.filter(F.col("line_id").isNotNull())
        .groupBy("line_id")
        .agg(F.avg("delay").alias("line_avg_delay"))
        .filter(F.col("line_avg_delay").isNotNull())
    )
    candidates = pings.filter(F.col("line_id").isNotNull() & F.col("delay").isNotNull())
    return (
        candidates.join(means, "line_id")
        .filter(F.col("delay") > F.col("line_avg_delay"))
        .select(*PING_COLUMNS, "line_avg_delay")
    )


def late_pings_per_line_day(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Per numbered line and local date, reports with delay above the mean of all reports."""
    threshold = global_avg_delay(pings).select("avg_delay").scalar()
    return (
        ensure_local_time(pings, zone)
        .filter(is_numbered_line("line_id") & (F.col("delay") > threshold))
        .groupBy("line_id", "local_date")
        .agg(F.count(F.lit(1)).alias("late_pings"))
        .orderBy("line_id", "local_date")
    )


def delay_quantiles_per_line(pings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per line.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges the
    summaries across tasks, so no line's delays are ever gathered in one place. With
    the default accuracy the rank error is at most n / 10,000, and every answer is a
    delay that occurs in the line.
    """
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        pings.filter(F.col("delay").isNotNull())
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "line_id", "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def delay_rollup(pings: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Report counts and mean delay by operator, line and local hour, with subtotals.

    One ``rollup`` gives the grouping sets (operator, line, hour), (operator, line),
    (operator) and (); ``level`` names the set from ``grouping_id``, so a null operator
    or line in the data stays distinguishable from a subtotal row.
    """
    level = (
        F.when(F.col("gid") == 0, "hour")
        .when(F.col("gid") == 1, "line")
        .when(F.col("gid") == 3, "operator")
        .otherwise("total")
    )
    return (
        ensure_local_time(pings, zone)
        .rollup("operator", "line_id", "local_hour")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.avg("delay").alias("avg_delay"),
            F.grouping_id().alias("gid"),
        )
        .select(level.alias("level"), "operator", "line_id", "local_hour", "pings", "avg_delay")
    )


def delay_histogram_per_operator(pings: DataFrame, width: int = 60) -> DataFrame:
    """Delay distribution per operator in buckets of ``width`` seconds.

    ``bucket = floor(delay / width) * width``, so -1 falls in -60 and 59 in 0. The
    share divides by the operator's total; that total is a window over the already
    aggregated (operator, bucket) rows, which are few.
    """
    counts = (
        pings.filter(F.col("delay").isNotNull())
        .groupBy(
            "operator",
            (F.floor(F.col("delay") / F.lit(width)) * F.lit(width)).cast("int").alias("bucket"),
        )
        .agg(F.count(F.lit(1)).alias("pings"))
    )
    totals = counts.groupBy(F.col("operator").alias("_op")).agg(F.sum("pings").alias("_total"))
    return (
        counts.join(totals, F.col("operator").eqNullSafe(F.col("_op")))
        .select("operator", "bucket", "pings", (F.col("pings") / F.col("_total")).alias("share"))
    )


def on_time_share_per_line_day(pings: DataFrame, early: int = -60, late: int = 300,
                               zone: str = SERVICE_ZONE) -> DataFrame:
    """Share of a line's reports within ``[early, late]`` seconds of delay, per local date."""
    d = F.col("delay")
    return (
        ensure_local_time(pings, zone)
        .filter(d.isNotNull())
        .groupBy("line_id", "local_date")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_if((d >= early) & (d <= late)).alias("on_time"),
            F.count_if(d < early).alias("early_n"),
            F.count_if(d > late).alias("late_n"),
        )
        .withColumn("share", F.col("on_time") / F.col("pings"))
    )


def unusual_line_days(pings: DataFrame, z: float = 2.0, zone: str = SERVICE_ZONE) -> DataFrame:
    """Line-days whose mean delay is more than ``z`` standard deviations from the line's usual day.

    Per line: ``mu`` and population ``sd`` of its daily means; lines with fewer than
    three days or ``sd = 0`` are left out.
    """
    days = line_day_delay(pings, zone).filter(
        F.col("avg_delay").isNotNull() & F.col("line_id").isNotNull()
    )
    stats = (
        days.groupBy("line_id")
        .agg(
            F.avg("avg_delay").alias("mu"),
            F.stddev_pop("avg_delay").alias("sd"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .filter((F.col("n_days") >= 3) & (F.col("sd") > 0))
    )
    score = (F.col("avg_delay") - F.col("mu")) / F.col("sd")
    return (
        days.join(stats, "line_id")
        .withColumn("score", score)
        .filter(F.abs(F.col("score")) > F.lit(z))
        .select("line_id", "local_date", "avg_delay", "mu", "sd", "score")
    )


def line_punctuality_trend(pings: DataFrame, early: int = -60, late: int = 300, days: int = 7,
                           zone: str = SERVICE_ZONE) -> DataFrame:
    """Daily on-time share per line with its rolling mean over the last ``days`` dates.

    ``rolling_share`` pools the reports of the line's dates within ``days`` calendar
    days up to and including the date (on-time reports over all reports, so busy days
    weigh more). The window runs over the per-(line, date) aggregate, a few dozen rows
    per line.
    """
    daily = (
        on_time_share_per_line_day(pings, early, late, zone)
        .filter(F.col("line_id").isNotNull())
        .withColumn("_day", F.unix_date("local_date"))
    )
    w = Window.partitionBy("line_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "line_id", "local_date", "pings", "on_time", "share",
        (F.sum("on_time").over(w) / F.sum("pings").over(w)).alias("rolling_share"),
    )
