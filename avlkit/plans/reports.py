"""The standard daily report run: each report written to its own folder, with a manifest."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from avlkit.config import shared_dir
from avlkit.plans import delays, journeys, stops, traffic

# The standard reports, in manifest order.
STANDARD_REPORTS = {
    "buses_per_area": (traffic.buses_per_area, traffic.BUSES_PER_AREA_SQL),
    "congested_buses": (traffic.congested_buses, traffic.CONGESTED_BUSES_SQL),
    "stops_per_line": (stops.stops_per_line, stops.STOPS_PER_LINE_SQL),
    "buses_at_stop": (stops.buses_at_stop, stops.BUSES_AT_STOP_SQL),
    "stop_visits_in_box": (stops.stop_visits_in_box, stops.STOP_VISITS_IN_BOX_SQL),
    "time_to_stop": (journeys.time_to_stop, journeys.TIME_TO_STOP_SQL),
    "delay_dates_per_line": (delays.delay_dates_per_line, delays.DELAY_DATES_PER_LINE_SQL),
    "operator_delay": (delays.operator_delay, delays.OPERATOR_DELAY_SQL),
}


def write_reports(spark: SparkSession, tables_dir: str, output_root: str, run_name: str) -> DataFrame:
    """Write every standard report to ``output_root/run_name/<report>`` and a manifest beside them.

    Each folder is replaced, so a rerun of the same run name gives the same folders.
    A report with no rows still gets its (empty) folder. The manifest row count of a
    report is read back from what was written.
    """
    run = f"{output_root.rstrip('/')}/{run_name}"
    manifest = []
    for name, (plan, _) in STANDARD_REPORTS.items():
        path = f"{run}/{name}"
        plan(spark, tables_dir).write.mode("overwrite").parquet(path)
        manifest.append((name, spark.read.parquet(path).count()))
    result = spark.createDataFrame(manifest, "report STRING, rows BIGINT")
    result.coalesce(1).write.mode("overwrite").json(f"{run}/_manifest")
    return result


def write_daily_reports(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                        run_name: str = "daily") -> DataFrame:
    """Run the standard reports over ``tables_dir``; returns the manifest (report, rows).

    Without ``output_root`` the reports go below the shared folder, in a place fixed
    for the input folder, so a rerun replaces the previous output of the same run.
    """
    if output_root is None:
        tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:10]
        output_root = f"{shared_dir(spark)}/reports-{tag}"
    return write_reports(spark, tables_dir, output_root, run_name)


WRITE_DAILY_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows"
    for name, (_, sql) in STANDARD_REPORTS.items()
)
