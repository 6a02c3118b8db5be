"""Named plans: service against the timetable, and dwell by hour."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from avlkit.operators import network, next_buses, timetable
from avlkit.plans.common import R, pings
from avlkit.tables import read_table


def schedule_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.schedule_adherence(read_table(spark, tables_dir, "timetable"), pings(spark, tables_dir))


SCHEDULE_ADHERENCE_SQL = """WITH a AS (SELECT vehicle_journey_id, time_frame, stop_id, min(ts_us) AS us FROM pings
  WHERE at_stop = 1 GROUP BY ALL)
SELECT t.*, make_timestamp(a.us) AS arrived_at, (a.us - epoch_us(t.scheduled_at)) / 1000000.0 AS deviation_s
FROM timetable t LEFT JOIN a ON t.vehicle_journey_id = a.vehicle_journey_id AND t.service_date = a.time_frame
  AND t.stop_id = a.stop_id"""


def service_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.service_delivered(read_table(spark, tables_dir, "timetable"), pings(spark, tables_dir))


SERVICE_DELIVERED_SQL = """WITH p AS (SELECT DISTINCT line_id, service_date, vehicle_journey_id AS v FROM timetable),
m AS (SELECT p.*, EXISTS (SELECT 1 FROM pings g WHERE g.vehicle_journey_id = p.v AND g.time_frame = p.service_date) AS ran FROM p)
SELECT line_id, service_date, count(v) AS planned_runs, count(v) FILTER (WHERE ran) AS operated_runs,
  count(v) FILTER (WHERE ran) / count(v) AS share,
  coalesce(list(v ORDER BY v) FILTER (WHERE NOT ran), []) AS missed
FROM m GROUP BY line_id, service_date"""


def dwell_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.dwell_by_hour(pings(spark, tables_dir), R.zone)


DWELL_BY_HOUR_SQL = f"""WITH d AS (SELECT stop_id, min(ts_us) AS a, (max(ts_us) - min(ts_us)) / 1000000.0 AS s FROM pings
  WHERE at_stop = 1 AND stop_id IS NOT NULL AND vehicle_journey_id IS NOT NULL AND time_frame IS NOT NULL
  GROUP BY vehicle_journey_id, time_frame, stop_id)
SELECT stop_id, CAST(hour(timezone('{R.zone}', to_timestamp(a / 1000000.0))) AS INT) AS local_hour,
  count(*) AS visits, median(s) AS median_dwell_s FROM d GROUP BY ALL"""


def excess_waiting_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.excess_waiting_time(read_table(spark, tables_dir, "timetable"), pings(spark, tables_dir))


EXCESS_WAITING_TIME_SQL = f"""WITH s AS ({SCHEDULE_ADHERENCE_SQL}),
p AS (SELECT line_id, direction, stop_id, epoch_us(scheduled_at - lag(scheduled_at) OVER (
  PARTITION BY line_id, direction, stop_id, service_date ORDER BY scheduled_at)) / 1000000.0 AS g FROM s),
a AS (SELECT line_id, direction, stop_id, epoch_us(arrived_at - lag(arrived_at) OVER (
  PARTITION BY line_id, direction, stop_id, service_date ORDER BY arrived_at)) / 1000000.0 AS g
  FROM s WHERE arrived_at IS NOT NULL),
pw AS (SELECT line_id, direction, stop_id, sum(g * g) / nullif(2 * sum(g), 0) AS w FROM p GROUP BY ALL),
aw AS (SELECT line_id, direction, stop_id, sum(g * g) / nullif(2 * sum(g), 0) AS w FROM a GROUP BY ALL)
SELECT line_id, direction, stop_id, pw.w AS planned_wait_s, aw.w AS actual_wait_s, aw.w - pw.w AS excess_wait_s
FROM pw LEFT JOIN aw USING (line_id, direction, stop_id)"""


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the standard request's stop, at the start of its hour."""
    depart_at = dt.datetime.combine(R.date, dt.time(R.hour), ZoneInfo(R.zone))
    return timetable.earliest_arrivals(read_table(spark, tables_dir, "timetable"), R.stop_id, depart_at, R.zone)


def answer_next_buses(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, name) for name in ("stop_requests", "timetable", "pings")]
    return next_buses.answer_next_buses(*tables)


ANSWER_NEXT_BUSES_SQL = f"""WITH s AS (SELECT *, epoch_us(arrived_at) AS us, epoch_us(scheduled_at) AS p FROM ({SCHEDULE_ADHERENCE_SQL})),
c AS (SELECT r.request_id, epoch_us(r.received_at) AS q, s.* FROM stop_requests r JOIN s ON r.stop_id = s.stop_id),
k AS (SELECT c.request_id, c.stop_time_id, max(a.stop_seq) AS reached,
  max({{'us': a.us, 'seq': a.stop_seq, 'id': a.stop_time_id, 'late': a.us - a.p}}).late AS late
  FROM c JOIN s a ON a.vehicle_journey_id = c.vehicle_journey_id AND a.service_date = c.service_date AND a.us <= c.q GROUP BY ALL),
e AS (SELECT c.*, c.p + coalesce(k.late, 0) AS x FROM c LEFT JOIN k USING (request_id, stop_time_id)
  WHERE k.reached IS NULL OR k.reached < c.stop_seq),
b AS (SELECT request_id, line_id, min({{'x': x, 'id': stop_time_id, 'v': vehicle_journey_id, 'p': p}}) AS b FROM e WHERE x > q GROUP BY ALL)
SELECT request_id, line_id, b.id AS stop_time_id, b.v AS vehicle_journey_id, make_timestamp(b.p) AS scheduled_at,
  make_timestamp(b.x) AS expected_at FROM b"""


def fleet_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.fleet_needed(read_table(spark, tables_dir, "timetable"))


FLEET_NEEDED_SQL = """WITH r AS (SELECT service_date, min({'t': scheduled_at, 's': stop_seq, 'i': stop_time_id, 'p': stop_id}) AS a,
  max({'t': scheduled_at, 's': stop_seq, 'i': stop_time_id, 'p': stop_id}) AS b FROM timetable GROUP BY service_date, vehicle_journey_id),
s AS (SELECT service_date, a.p AS stop_id, a.t AS t FROM r), e AS (SELECT service_date, b.p AS stop_id, b.t AS t FROM r),
n AS (SELECT s.service_date, s.stop_id, (SELECT count(*) FROM s x WHERE x.service_date = s.service_date AND x.stop_id = s.stop_id AND x.t <= s.t)
  - (SELECT count(*) FROM e WHERE e.service_date = s.service_date AND e.stop_id = s.stop_id AND e.t < s.t) AS short FROM s),
k AS (SELECT service_date, stop_id, sum(a) AS starts, sum(b) AS ends FROM (
  SELECT service_date, stop_id, 1 AS a, 0 AS b FROM s UNION ALL SELECT service_date, stop_id, 0, 1 FROM e) GROUP BY ALL)
SELECT service_date, stop_id, CAST(starts AS BIGINT) AS starts, CAST(ends AS BIGINT) AS ends,
  greatest(coalesce((SELECT max(short) FROM n WHERE n.service_date = k.service_date AND n.stop_id = k.stop_id), 0), 0) AS buses FROM k"""


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.missed_connections(read_table(spark, tables_dir, "timetable"), pings(spark, tables_dir))


MISSED_CONNECTIONS_SQL = """WITH g AS (SELECT vehicle_journey_id, time_frame, stop_id, min(ts_us) AS a, max(ts_us) AS d FROM pings
  WHERE at_stop = 1 GROUP BY ALL),
u AS (SELECT * EXCLUDE (stop_time_id), min(stop_time_id) AS id FROM timetable GROUP BY ALL),
t AS (SELECT u.*, g.a, g.d, min(stop_seq) OVER w AS lo, max(stop_seq) OVER w AS hi FROM u LEFT JOIN g
  ON g.vehicle_journey_id = u.vehicle_journey_id AND g.time_frame = u.service_date AND g.stop_id = u.stop_id
  WINDOW w AS (PARTITION BY u.vehicle_journey_id, u.service_date)),
c AS (SELECT f.stop_id, f.line_id AS from_line, n.line_id AS to_line, n.direction AS to_direction, f.a, n.d,
  row_number() OVER (PARTITION BY f.id, n.line_id, n.direction ORDER BY n.scheduled_at, n.id) AS k
  FROM t f JOIN t n ON f.stop_id = n.stop_id AND f.line_id <> n.line_id AND n.scheduled_at BETWEEN f.scheduled_at AND f.scheduled_at + INTERVAL 10 MINUTE
  WHERE f.stop_seq > f.lo AND n.stop_seq < n.hi)
SELECT stop_id, from_line, to_line, to_direction, count(*) AS planned, count(a + d) AS judged, count(*) FILTER (WHERE d < a) AS missed,
  count(*) FILTER (WHERE d < a) / nullif(count(a + d), 0) AS missed_share FROM c WHERE k = 1 GROUP BY ALL"""


def revise_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.revise_timetable(read_table(spark, tables_dir, "timetable"), pings(spark, tables_dir), R.zone)


def stop_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.stop_importance(read_table(spark, tables_dir, "timetable"))
