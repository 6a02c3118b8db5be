"""Shared pieces of the named query plans: the standard request and SQL fragments.

Every plan in this package is a function of ``(spark, tables_dir)`` that reads the
stored tables and returns the lazy result DataFrame of one report. Reports that
answer a request (a stop at a date and hour, a map box, a line's travel time) take
it from ``STANDARD_REQUEST`` unless the caller passes another one.

Next to each plan is a SQL text with the same definition, written for DuckDB over
the same tables (registered as views named after them). It states what the report
returns independently of the Spark code and is used to test it.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from avlkit.config import BASELINE_CUTOFF, SERVICE_ZONE
from avlkit.tables import read_pings, read_table


@dataclasses.dataclass(frozen=True)
class ReportRequest:
    """The parameters of the request-driven reports."""

    date: dt.date = dt.date(2013, 1, 18)
    hour: int = 7
    stop_id: int = 6073
    line_id: str = "16"
    travel_date: dt.date = dt.date(2013, 1, 5)
    travel_stop_id: int = 5582
    min_lat: float = 53.30
    min_lon: float = -6.30
    max_lat: float = 53.36
    max_lon: float = -6.20
    cutoff: dt.date = BASELINE_CUTOFF
    zone: str = SERVICE_ZONE

    @property
    def box(self) -> dict:
        return {"min_lat": self.min_lat, "min_lon": self.min_lon,
                "max_lat": self.max_lat, "max_lon": self.max_lon}

    @property
    def viewport(self) -> dict:
        """The box as a viewport: north-west start corner, south-east end corner."""
        return {"start_lat": self.max_lat, "start_lon": self.min_lon,
                "end_lat": self.min_lat, "end_lon": self.max_lon}


STANDARD_REQUEST = ReportRequest()
R = STANDARD_REQUEST


def pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pings(spark, tables_dir)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# DuckDB: the ping table with its local wall clock, date and hour in the service zone.
PINGS_LOCAL_SQL = f"""pl AS (
  SELECT *, CAST(local_ts AS DATE) AS local_date, CAST(hour(local_ts) AS INTEGER) AS local_hour
  FROM (SELECT *, timezone('{SERVICE_ZONE}', to_timestamp(ts_us // 1000000)) AS local_ts FROM pings)
)"""

# DuckDB: the centre of the bounding box and the quadrant of every ping that has one.
AREA_PINGS_SQL = f"""{PINGS_LOCAL_SQL},
mid AS (
  SELECT (min(longitude) + max(longitude)) / 2 AS mid_lon,
         (min(latitude) + max(latitude)) / 2 AS mid_lat FROM pings
),
ap AS (
  SELECT * FROM (
    SELECT pl.*, CASE
      WHEN latitude > mid_lat AND longitude > mid_lon THEN 'Area 1'
      WHEN latitude < mid_lat AND longitude < mid_lon THEN 'Area 2'
      WHEN latitude > mid_lat AND longitude < mid_lon THEN 'Area 3'
      WHEN latitude < mid_lat AND longitude > mid_lon THEN 'Area 4' END AS area
    FROM pl, mid) WHERE area IS NOT NULL
)"""

# DuckDB: distinct journey ids with a null id counting as one journey.
JOURNEYS_SQL = ("(count(DISTINCT vehicle_journey_id) "
                "+ max(CASE WHEN vehicle_journey_id IS NULL THEN 1 ELSE 0 END))")


def sql_date(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"
