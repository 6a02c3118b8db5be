"""Named plans: stops, stop activity and stop visits in a map box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avlkit.operators import network, stops
from avlkit.plans.common import PINGS_LOCAL_SQL, R, pings, sql_date

# DuckDB: haversine distance in the unit of the radius.
def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str, radius: float) -> str:
    return (f"(2 * {radius} * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))")


def stops_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.stops_per_line(pings(spark, tables_dir))


STOPS_PER_LINE_SQL = """SELECT line_id, list_sort(list_distinct(list(stop_id))) AS stops FROM pings
WHERE at_stop = 1 AND stop_id IS NOT NULL GROUP BY line_id"""


def lines_per_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.lines_per_stop(pings(spark, tables_dir))


LINES_PER_STOP_SQL = """SELECT stop_id, list_sort(list_distinct(list(line_id))) AS lines,
  CAST(count(DISTINCT line_id) AS INTEGER) AS n_lines FROM pings
WHERE at_stop = 1 AND stop_id IS NOT NULL AND line_id IS NOT NULL GROUP BY stop_id"""


def buses_at_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.buses_at_stop(pings(spark, tables_dir), R.date, R.hour, R.stop_id, R.zone)


_AT_STOP_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT line_id, count(*) AS pings FROM pl
WHERE at_stop = 1 AND local_date = {sql_date(R.date)} AND local_hour = {R.hour} AND stop_id = {R.stop_id}
GROUP BY line_id ORDER BY line_id NULLS FIRST"""

BUSES_AT_STOP_SQL = _AT_STOP_SQL


def buses_at_stop_head(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return buses_at_stop(spark, tables_dir).limit(n)


BUSES_AT_STOP_HEAD_SQL = _AT_STOP_SQL + " LIMIT 50"


def _box_sql() -> str:
    return (f"at_stop = 1 AND latitude > {R.min_lat} AND latitude < {R.max_lat} "
            f"AND longitude > {R.min_lon} AND longitude < {R.max_lon}")


# DuckDB: first at-stop ping per (journey, stop) among rows matching a condition.
def first_visits_sql(condition: str) -> str:
    return f"""kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_journey_id, stop_id
      ORDER BY ts_us, longitude NULLS LAST, latitude NULLS LAST) AS rn FROM pl WHERE {condition})
  WHERE rn = 1
)"""


def stop_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.stop_visits(pings(spark, tables_dir), R.zone)


STOP_VISITS_SQL = f"""WITH {PINGS_LOCAL_SQL}, {first_visits_sql("at_stop = 1")}
SELECT vehicle_journey_id, stop_id, ts_us, local_date, local_hour, line_id, longitude, latitude FROM kept"""


def stop_visits_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.stop_visits_in_box(pings(spark, tables_dir), **R.box, zone=R.zone)


STOP_VISITS_IN_BOX_SQL = f"""WITH {PINGS_LOCAL_SQL}, {first_visits_sql(_box_sql())}
SELECT local_date, local_hour, count(*) AS visits FROM kept GROUP BY ALL ORDER BY ALL"""


def viewport_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.viewport_points(pings(spark, tables_dir), **R.viewport)


VIEWPORT_POINTS_SQL = f"""WITH {PINGS_LOCAL_SQL}, {first_visits_sql(_box_sql())}
SELECT longitude, latitude FROM kept"""


def busiest_stops_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.busiest_stops_per_day(pings(spark, tables_dir), 10, R.zone)


BUSIEST_STOPS_PER_DAY_SQL = f"""WITH {PINGS_LOCAL_SQL},
v AS (SELECT local_date, stop_id, count(DISTINCT vehicle_journey_id) AS visits FROM pl
      WHERE at_stop = 1 AND stop_id IS NOT NULL AND vehicle_journey_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY local_date ORDER BY visits DESC) AS INTEGER) AS rank FROM v)
SELECT * FROM r WHERE rank <= 10"""


def stop_hour_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.stop_hour_delay(pings(spark, tables_dir), R.zone)


STOP_HOUR_DELAY_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT stop_id, local_hour, count(*) AS pings, avg(delay) AS avg_delay, max(delay) AS max_delay,
  (count(DISTINCT vehicle_journey_id) + max(CASE WHEN vehicle_journey_id IS NULL THEN 1 ELSE 0 END)) AS journeys
FROM pl WHERE at_stop = 1 AND stop_id IS NOT NULL AND delay IS NOT NULL GROUP BY stop_id, local_hour"""


def approx_journeys_per_stop_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.approx_journeys_per_stop_day(pings(spark, tables_dir), 0.02, R.zone)


def transfer_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.transfer_stops(pings(spark, tables_dir), 3)


TRANSFER_STOPS_SQL = """WITH n AS (SELECT DISTINCT stop_id, upper(trim(line_id)) AS line FROM pings
  WHERE at_stop = 1 AND stop_id IS NOT NULL AND line_id IS NOT NULL)
SELECT stop_id, CAST(count(*) AS INTEGER) AS n_lines, list_sort(list(line)) AS lines FROM n
WHERE line <> '0' GROUP BY stop_id HAVING count(*) >= 3"""


def shared_stop_line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.shared_stop_line_pairs(pings(spark, tables_dir))


_PAIRS_SQL = """pairs AS (SELECT DISTINCT line_id, stop_id FROM pings
  WHERE at_stop = 1 AND stop_id IS NOT NULL AND line_id IS NOT NULL)"""

SHARED_STOP_LINE_PAIRS_SQL = f"""WITH {_PAIRS_SQL},
sz AS (SELECT line_id, count(*) AS n FROM pairs GROUP BY line_id),
sh AS (SELECT a.line_id AS line_a, b.line_id AS line_b, count(*) AS shared
       FROM pairs a JOIN pairs b ON a.stop_id = b.stop_id AND a.line_id < b.line_id GROUP BY ALL)
SELECT line_a, line_b, shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM sh JOIN sz sa ON sa.line_id = line_a JOIN sz sb ON sb.line_id = line_b"""


def stop_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.stop_locations(pings(spark, tables_dir))


STOP_LOCATIONS_SQL = f"""WITH r AS (SELECT DISTINCT * FROM pings
  WHERE at_stop = 1 AND stop_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
c AS (SELECT stop_id, count(*) AS reports, avg(longitude) AS lon, avg(latitude) AS lat,
        list_sort(list_distinct(list(line_id))) AS lines FROM r GROUP BY stop_id)
SELECT c.stop_id, reports, lon, lat,
  max({haversine_sql("lon", "lat", "longitude", "latitude", 6371008.8)}) AS spread_m, lines
FROM c JOIN r USING (stop_id) GROUP BY c.stop_id, reports, lon, lat, lines"""


def stop_reachability(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    return network.stop_reachability(pings(spark, tables_dir), R.stop_id, k)


STOP_REACHABILITY_SQL = f"""WITH RECURSIVE {_PAIRS_SQL},
inc AS (SELECT * FROM pairs WHERE line_id <> '0'),
reach(stop_id, changes) AS (
  SELECT {R.stop_id}, -1
  UNION
  SELECT b.stop_id, r.changes + 1 FROM reach r JOIN inc a ON a.stop_id = r.stop_id
    JOIN inc b ON b.line_id = a.line_id WHERE r.changes < 2
)
SELECT stop_id, CAST(greatest(min(changes), 0) AS INTEGER) AS changes FROM reach GROUP BY stop_id"""


def stop_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.stop_network_components(pings(spark, tables_dir))


STOP_NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE {_PAIRS_SQL},
links AS (SELECT DISTINCT a.stop_id AS s, b.stop_id AS t FROM pairs a JOIN pairs b USING (line_id)),
walk(s, t) AS (SELECT s, t FROM links UNION SELECT w.s, l.t FROM walk w JOIN links l ON l.s = w.t),
comp AS (SELECT s AS stop_id, CAST(min(t) AS INTEGER) AS component FROM walk GROUP BY s)
SELECT stop_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
