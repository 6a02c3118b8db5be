"""Named plans: the way of each run, vehicles that met, and summaries of lines over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avlkit.config import fresh_subdir
from avlkit.operators import fleet_size, periods, proximity, tracks
from avlkit.plans.common import R, pings
from avlkit.plans.stops import haversine_sql
from avlkit.tables import read_table


def simplify_journey_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.simplify_journey_tracks(pings(spark, tables_dir))


def match_runs_to_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.match_runs_to_routes(pings(spark, tables_dir), read_table(spark, tables_dir, "timetable"))


def identify_unlabelled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.identify_unlabelled_runs(pings(spark, tables_dir), read_table(spark, tables_dir, "timetable"))


def vehicles_close_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proximity.vehicles_close_together(pings(spark, tables_dir), zone=R.zone)


VEHICLES_CLOSE_TOGETHER_SQL = f"""WITH d AS (SELECT DISTINCT vehicle_id AS v, ts_us AS t, longitude AS x, latitude AS y FROM pings
  WHERE vehicle_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
p AS (SELECT a.v AS vehicle_a, b.v AS vehicle_b, least(a.t, b.t) AS t, {haversine_sql("a.x", "a.y", "b.x", "b.y", 6371008.8)} AS m
  FROM d a JOIN d b ON a.v < b.v AND b.t BETWEEN a.t - 30000000 AND a.t + 30000000)
SELECT vehicle_a, vehicle_b, CAST(timezone('{R.zone}', to_timestamp(t // 1000000)) AS DATE) AS local_date,
  count(*) AS contacts, min(t) AS first_us, min(m) AS closest_m FROM p WHERE m <= 50 GROUP BY ALL"""


def distinct_vehicles_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the daily summaries of all pings, and answers for the whole time from them."""
    path = fresh_subdir(spark, "daily-vehicles")
    fleet_size.store_daily_vehicles(pings(spark, tables_dir), path, R.zone)
    return fleet_size.distinct_vehicles(spark.read.parquet(path))


def delay_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.delay_change_points(pings(spark, tables_dir), R.zone)
