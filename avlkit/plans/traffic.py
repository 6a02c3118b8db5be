"""Named plans: traffic and congestion by area, and local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avlkit.functions import localtime
from avlkit.operators import areas
from avlkit.plans.common import AREA_PINGS_SQL, JOURNEYS_SQL, PINGS_LOCAL_SQL, R, pings, sql_date


def add_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return localtime.add_local_time(pings(spark, tables_dir), R.zone)


ADD_LOCAL_TIME_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT * REPLACE (CAST(local_ts AS TIMESTAMP) AS local_ts) FROM pl"""


def split_at_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return localtime.split_at_date(pings(spark, tables_dir), R.cutoff, R.zone)


SPLIT_AT_DATE_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT ts_us, vehicle_journey_id, local_date,
  CASE WHEN local_date < {sql_date(R.cutoff)} THEN 'baseline'
       WHEN local_date >= {sql_date(R.cutoff)} THEN 'evaluation' END AS period
FROM pl"""


def geo_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.geo_midpoint(pings(spark, tables_dir))


GEO_MIDPOINT_SQL = """SELECT min(longitude) AS min_lon, max(longitude) AS max_lon,
  min(latitude) AS min_lat, max(latitude) AS max_lat,
  (min(longitude) + max(longitude)) / 2 AS mid_lon, (min(latitude) + max(latitude)) / 2 AS mid_lat
FROM pings"""


def assign_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.assign_area(pings(spark, tables_dir))


ASSIGN_AREA_SQL = f"""WITH {AREA_PINGS_SQL}
SELECT * EXCLUDE (local_ts, local_date, local_hour) FROM ap"""


def buses_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.buses_per_area(pings(spark, tables_dir), R.zone)


BUSES_PER_AREA_SQL = f"""WITH {AREA_PINGS_SQL}
SELECT local_date, area, {JOURNEYS_SQL} AS journeys FROM ap GROUP BY local_date, area
ORDER BY local_date, area"""


def area_traffic_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.area_traffic_by_date(pings(spark, tables_dir), R.zone)


AREA_TRAFFIC_BY_DATE_SQL = f"""WITH {AREA_PINGS_SQL},
per AS (SELECT local_date, area, {JOURNEYS_SQL} AS j FROM ap GROUP BY local_date, area),
tot AS (SELECT local_date, {JOURNEYS_SQL} AS total FROM ap GROUP BY local_date)
SELECT tot.local_date,
  coalesce(sum(CASE WHEN area = 'Area 1' THEN j END), 0)::BIGINT AS area_1,
  coalesce(sum(CASE WHEN area = 'Area 2' THEN j END), 0)::BIGINT AS area_2,
  coalesce(sum(CASE WHEN area = 'Area 3' THEN j END), 0)::BIGINT AS area_3,
  coalesce(sum(CASE WHEN area = 'Area 4' THEN j END), 0)::BIGINT AS area_4,
  any_value(total)::BIGINT AS total
FROM tot JOIN per USING (local_date) GROUP BY tot.local_date"""


def hourly_area_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.hourly_area_traffic(pings(spark, tables_dir), R.cutoff, R.zone)


_HOURLY_SQL = f"""hat AS (
  SELECT area, local_date, local_hour, {JOURNEYS_SQL} AS journeys FROM ap
  WHERE local_date < {sql_date(R.cutoff)} GROUP BY area, local_date, local_hour
)"""

HOURLY_AREA_TRAFFIC_SQL = f"""WITH {AREA_PINGS_SQL}, {_HOURLY_SQL} SELECT * FROM hat"""


def traffic_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.traffic_baseline(pings(spark, tables_dir), R.cutoff, R.zone)


TRAFFIC_BASELINE_SQL = f"""WITH {AREA_PINGS_SQL}, {_HOURLY_SQL}
SELECT avg(journeys) AS avg_journeys FROM hat"""


def busy_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.busy_areas(pings(spark, tables_dir), R.cutoff, R.zone)


_BUSY_SQL = f"""busy AS (
  SELECT area, count(*) AS pings FROM ap WHERE local_date >= {sql_date(R.cutoff)} GROUP BY area
  HAVING count(*) > (SELECT avg(journeys) FROM hat)
)"""

BUSY_AREAS_SQL = f"""WITH {AREA_PINGS_SQL}, {_HOURLY_SQL}, {_BUSY_SQL} SELECT * FROM busy"""


def congested_buses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.congested_buses(pings(spark, tables_dir), R.cutoff, R.zone)


CONGESTED_BUSES_SQL = f"""WITH {AREA_PINGS_SQL}, {_HOURLY_SQL}, {_BUSY_SQL}
SELECT area, local_date, local_hour, count(*) AS congested_pings FROM ap
WHERE local_date >= {sql_date(R.cutoff)} AND congestion = 1 AND area IN (SELECT area FROM busy)
GROUP BY area, local_date, local_hour"""


def congestion_grid_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.congestion_grid_hourly(pings(spark, tables_dir), 0.01, R.zone)


CONGESTION_GRID_HOURLY_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT CAST(floor(longitude / 0.01) AS INTEGER) AS cell_x, CAST(floor(latitude / 0.01) AS INTEGER) AS cell_y,
  local_hour, count(*) AS pings, count(*) FILTER (WHERE congestion = 1) AS congested,
  count(*) FILTER (WHERE congestion = 1) / count(*) AS share
FROM pl WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND congestion IS NOT NULL
GROUP BY ALL"""
