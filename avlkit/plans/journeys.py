"""Named plans: journey starts, travel time to a stop, run summaries, dwell, headways, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avlkit.config import fresh_subdir
from avlkit.operators import eta, journeys
from avlkit.plans.common import PINGS_LOCAL_SQL, R, pings, sql_date


def journey_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.journey_starts(pings(spark, tables_dir))


JOURNEY_STARTS_SQL = """SELECT vehicle_journey_id, min(ts_us) AS start_us FROM pings
WHERE vehicle_journey_id IS NOT NULL GROUP BY vehicle_journey_id"""


def journey_time_to_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.journey_time_to_stop(pings(spark, tables_dir), R.line_id, R.travel_date,
                                         R.travel_stop_id, R.zone)


_PER_JOURNEY_SQL = f"""j AS (
  SELECT vehicle_journey_id, min(ts_us) AS start_us,
    min(ts_us) FILTER (WHERE at_stop = 1 AND stop_id = {R.travel_stop_id}) AS arrival_us
  FROM pl WHERE line_id = '{R.line_id}' AND local_date = {sql_date(R.travel_date)}
    AND vehicle_journey_id IS NOT NULL
  GROUP BY vehicle_journey_id HAVING arrival_us IS NOT NULL
)"""

JOURNEY_TIME_TO_STOP_SQL = f"""WITH {PINGS_LOCAL_SQL}, {_PER_JOURNEY_SQL}
SELECT *, (arrival_us - start_us) / 60000000.0 AS minutes FROM j"""


def time_to_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.time_to_stop(pings(spark, tables_dir), R.line_id, R.travel_date,
                                 R.travel_stop_id, R.zone)


TIME_TO_STOP_SQL = f"""WITH {PINGS_LOCAL_SQL}, {_PER_JOURNEY_SQL},
a AS (SELECT avg((arrival_us - start_us) / 60000000.0) AS avg_minutes, count(*) AS journeys FROM j)
SELECT '{R.line_id}' AS line_id, {sql_date(R.travel_date)} AS local_date,
  CAST({R.travel_stop_id} AS INTEGER) AS stop_id, avg_minutes, journeys,
  CASE WHEN avg_minutes IS NOT NULL THEN printf('Time to bus stop %d for line %s, at date %s: %.6f minutes',
    {R.travel_stop_id}, '{R.line_id}', '{R.travel_date.isoformat()}', avg_minutes) END AS message
FROM a"""


def journey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.journey_summary(pings(spark, tables_dir))


_SUMMARY_SQL = """s AS (
  SELECT vehicle_journey_id, time_frame, min(ts_us) AS start_us, max(ts_us) AS end_us,
    (max(ts_us) - min(ts_us)) / 60000000.0 AS minutes, count(*) AS pings,
    count(DISTINCT stop_id) FILTER (WHERE at_stop = 1) AS stops_visited,
    -(min({'t': ts_us, 'n': -delay}) FILTER (WHERE delay IS NOT NULL)).n AS first_delay,
    (max({'t': ts_us, 'd': delay}) FILTER (WHERE delay IS NOT NULL)).d AS last_delay,
    list_sort(list_distinct(list(line_id))) AS lines
  FROM pings WHERE vehicle_journey_id IS NOT NULL AND time_frame IS NOT NULL
  GROUP BY vehicle_journey_id, time_frame
)"""

JOURNEY_SUMMARY_SQL = f"WITH {_SUMMARY_SQL} SELECT * FROM s"

# DuckDB: each run's line, from its earliest ping with a known line (ties: smallest).
_RUN_LINE_SQL = """rl AS (
  SELECT vehicle_journey_id, time_frame, (min({'t': ts_us, 'l': line_id})).l AS line_id FROM pings
  WHERE vehicle_journey_id IS NOT NULL AND time_frame IS NOT NULL AND line_id IS NOT NULL
  GROUP BY vehicle_journey_id, time_frame
)"""


def stop_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.stop_dwell_times(pings(spark, tables_dir))


_DWELL_SQL = """dw AS (
  SELECT vehicle_journey_id, time_frame, stop_id, min(ts_us) AS arrive_us, max(ts_us) AS leave_us,
    (max(ts_us) - min(ts_us)) / 1000000.0 AS dwell_s, count(DISTINCT ts_us) AS reports FROM pings
  WHERE at_stop = 1 AND vehicle_journey_id IS NOT NULL AND time_frame IS NOT NULL AND stop_id IS NOT NULL
  GROUP BY ALL
)"""

STOP_DWELL_TIMES_SQL = f"WITH {_DWELL_SQL} SELECT * FROM dw"


def stop_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.stop_headways(pings(spark, tables_dir), R.zone)


_HEADWAYS_SQL = f"""{PINGS_LOCAL_SQL},
arr AS (SELECT line_id, local_date, stop_id, vehicle_journey_id, min(ts_us) AS arrival_us FROM pl
  WHERE at_stop = 1 AND line_id IS NOT NULL AND vehicle_journey_id IS NOT NULL AND stop_id IS NOT NULL
  GROUP BY ALL),
hw AS (SELECT *, lag(vehicle_journey_id) OVER w AS prev_journey_id, lag(arrival_us) OVER w AS prev_us
  FROM arr WINDOW w AS (PARTITION BY line_id, local_date, stop_id ORDER BY arrival_us, vehicle_journey_id)),
h AS (SELECT line_id, local_date, stop_id, vehicle_journey_id, arrival_us, prev_journey_id,
  (arrival_us - prev_us) / 1000000.0 AS headway_s FROM hw WHERE prev_us IS NOT NULL)"""

STOP_HEADWAYS_SQL = f"WITH {_HEADWAYS_SQL} SELECT * FROM h"


def bus_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.bus_bunching(pings(spark, tables_dir), 60.0, R.zone)


BUS_BUNCHING_SQL = f"""WITH {_HEADWAYS_SQL}
SELECT line_id, local_date, stop_id, vehicle_journey_id, prev_journey_id, headway_s FROM h
WHERE headway_s <= 60"""


def segment_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.segment_travel_times(pings(spark, tables_dir), R.zone)


SEGMENT_TRAVEL_TIMES_SQL = f"""WITH {_DWELL_SQL}, {_RUN_LINE_SQL},
legs AS (SELECT rl.line_id, dw.stop_id AS from_stop,
    lead(dw.stop_id) OVER w AS to_stop, lead(arrive_us) OVER w AS next_us, leave_us
  FROM dw JOIN rl USING (vehicle_journey_id, time_frame)
  WINDOW w AS (PARTITION BY vehicle_journey_id, time_frame ORDER BY arrive_us, dw.stop_id))
SELECT line_id, from_stop, to_stop,
  CAST(hour(timezone('{R.zone}', to_timestamp(leave_us // 1000000))) AS INTEGER) AS hour,
  count(*) AS runs, avg((next_us - leave_us) / 1000000.0) AS mean_s,
  min((next_us - leave_us) / 1000000.0) AS min_s, max((next_us - leave_us) / 1000000.0) AS max_s
FROM legs WHERE to_stop IS NOT NULL GROUP BY ALL"""


def journey_stop_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.journey_stop_sequence(pings(spark, tables_dir))


JOURNEY_STOP_SEQUENCE_SQL = f"""WITH {_DWELL_SQL}
SELECT vehicle_journey_id, time_frame, list(stop_id ORDER BY arrive_us, stop_id) AS stops,
  CAST(count(*) AS INTEGER) AS n_stops FROM dw GROUP BY vehicle_journey_id, time_frame"""


def line_route_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.line_route_order(pings(spark, tables_dir))


def midnight_crossing_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.midnight_crossing_journeys(pings(spark, tables_dir), R.zone)


MIDNIGHT_CROSSING_JOURNEYS_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT vehicle_journey_id, time_frame,
  (min({{'t': ts_us, 'l': line_id}}) FILTER (WHERE line_id IS NOT NULL)).l AS line_id,
  count(*) AS pings_total, count(*) FILTER (WHERE local_date <> time_frame) AS pings_other_date,
  max(local_date) AS last_local_date
FROM pl WHERE vehicle_journey_id IS NOT NULL AND time_frame IS NOT NULL
GROUP BY vehicle_journey_id, time_frame HAVING count(*) FILTER (WHERE local_date <> time_frame) > 0"""


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.congestion_episodes(pings(spark, tables_dir))


CONGESTION_EPISODES_SQL = """WITH d AS (SELECT DISTINCT * FROM pings
  WHERE vehicle_journey_id IS NOT NULL AND time_frame IS NOT NULL AND congestion IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY vehicle_journey_id, time_frame
    ORDER BY ts_us, longitude NULLS LAST, latitude NULLS LAST, line_id NULLS LAST, direction NULLS LAST,
      journey_id NULLS LAST, operator NULLS LAST, delay NULLS LAST, block_id NULLS LAST,
      vehicle_id NULLS LAST, stop_id NULLS LAST, at_stop NULLS LAST, congestion) AS rn FROM d),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY vehicle_journey_id, time_frame, congestion ORDER BY rn) AS isl
  FROM o),
e AS (SELECT vehicle_journey_id, time_frame, isl, min(rn) AS first_rn, min(ts_us) AS start_us,
    max(ts_us) AS end_us, count(*) AS reports, (min({'r': rn, 's': stop_id})).s AS start_stop
  FROM g WHERE congestion = 1 GROUP BY ALL)
SELECT vehicle_journey_id, time_frame,
  CAST(row_number() OVER (PARTITION BY vehicle_journey_id, time_frame ORDER BY first_rn) AS INTEGER) AS episode,
  start_us, end_us, reports, start_stop FROM e"""


def delay_growth_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.delay_growth_per_line(pings(spark, tables_dir), R.zone)


DELAY_GROWTH_PER_LINE_SQL = f"""WITH {_SUMMARY_SQL}, {_RUN_LINE_SQL}
SELECT line_id, CAST(hour(timezone('{R.zone}', to_timestamp(start_us // 1000000))) AS INTEGER) AS hour,
  count(*) AS runs, avg(last_delay - first_delay) AS mean_gain, max(last_delay - first_delay) AS max_gain
FROM s JOIN rl USING (vehicle_journey_id, time_frame)
WHERE first_delay IS NOT NULL AND last_delay IS NOT NULL GROUP BY ALL"""


def eta_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the stop ETA model on runs before the cutoff, save it, and predict the later runs."""
    path = model_path or fresh_subdir(spark, "eta-model")
    return eta.eta_model(pings(spark, tables_dir), path, R.cutoff)


def stop_dwell_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.stop_dwell_outliers(pings(spark, tables_dir), 3.0)


STOP_DWELL_OUTLIERS_SQL = f"""WITH {_DWELL_SQL},
s AS (SELECT stop_id, avg(dwell_s) AS mean_s, stddev_pop(dwell_s) AS sd_s, count(*) AS runs FROM dw
      GROUP BY stop_id HAVING stddev_pop(dwell_s) > 0)
SELECT vehicle_journey_id, time_frame, stop_id, arrive_us, dwell_s, mean_s, sd_s,
  (dwell_s - mean_s) / sd_s AS score
FROM dw JOIN s USING (stop_id) WHERE (dwell_s - mean_s) / sd_s > 3.0"""


def segment_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.segment_speed_by_hour(pings(spark, tables_dir), R.zone)


SEGMENT_SPEED_BY_HOUR_SQL = f"""WITH stopped AS (SELECT * FROM pings WHERE at_stop = 1 AND stop_id IS NOT NULL
    AND vehicle_journey_id IS NOT NULL AND time_frame IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
v AS (SELECT vehicle_journey_id, time_frame, stop_id,
        min({{'t': ts_us, 'lon': longitude, 'lat': latitude}}) AS vin,
        max({{'t': ts_us, 'lon': longitude, 'lat': latitude}}) AS vout
      FROM stopped GROUP BY ALL),
{_RUN_LINE_SQL},
legs AS (SELECT rl.line_id, v.stop_id AS from_stop, lead(v.stop_id) OVER w AS to_stop, vout AS f, lead(vin) OVER w AS t
  FROM v JOIN rl USING (vehicle_journey_id, time_frame)
  WINDOW w AS (PARTITION BY vehicle_journey_id, time_frame ORDER BY vin.t, v.stop_id)),
k AS (SELECT line_id, from_stop, to_stop,
    CAST(hour(timezone('{R.zone}', to_timestamp(f.t // 1000000))) AS INTEGER) AS hour,
    (t.t - f.t) / 1000000.0 AS s,
    2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(t.lat) - radians(f.lat)) / 2), 2)
      + cos(radians(f.lat)) * cos(radians(t.lat)) * pow(sin((radians(t.lon) - radians(f.lon)) / 2), 2)))) AS km
  FROM legs WHERE to_stop IS NOT NULL)
SELECT line_id, from_stop, to_stop, hour, count(*) AS legs, avg(km) AS mean_km, avg(km / s * 3600) AS mean_kmh
FROM k WHERE s > 0 GROUP BY ALL"""


def headway_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.headway_regularity(pings(spark, tables_dir), R.zone)


HEADWAY_REGULARITY_SQL = f"""WITH {_HEADWAYS_SQL}
SELECT line_id, stop_id, count(*) AS headways, avg(headway_s) AS mean_s, stddev_pop(headway_s) AS sd_s,
  CASE WHEN avg(headway_s) > 0 THEN stddev_pop(headway_s) / avg(headway_s) END AS cv
FROM h GROUP BY line_id, stop_id"""


def delay_change_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.delay_change_by_segment(pings(spark, tables_dir))


DELAY_CHANGE_BY_SEGMENT_SQL = f"""WITH {_RUN_LINE_SQL},
v AS (SELECT vehicle_journey_id, time_frame, stop_id,
        min({{'t': ts_us, 'n': -delay}}) AS vin, max({{'t': ts_us, 'd': delay}}) AS vout
      FROM pings WHERE at_stop = 1 AND stop_id IS NOT NULL AND delay IS NOT NULL
        AND vehicle_journey_id IS NOT NULL AND time_frame IS NOT NULL GROUP BY ALL),
legs AS (SELECT rl.line_id, v.stop_id AS from_stop, lead(v.stop_id) OVER w AS to_stop,
    vout.d AS leave_delay, -(lead(vin) OVER w).n AS arrive_delay
  FROM v JOIN rl USING (vehicle_journey_id, time_frame)
  WINDOW w AS (PARTITION BY vehicle_journey_id, time_frame ORDER BY vin.t, v.stop_id))
SELECT line_id, from_stop, to_stop, count(*) AS legs, avg(arrive_delay - leave_delay) AS mean_change,
  max(arrive_delay - leave_delay) AS max_change
FROM legs WHERE to_stop IS NOT NULL GROUP BY ALL"""
