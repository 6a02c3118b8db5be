"""Named plans: punctuality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avlkit.operators import delays
from avlkit.plans.common import PINGS_LOCAL_SQL, R, pings

# DuckDB: a line id that, trimmed of spaces, is a whole number above 0 fitting 32 bits.
NUMBERED_LINE_SQL = ("(regexp_full_match(trim(line_id), '[+-]?[0-9]+') "
                     "AND TRY_CAST(trim(line_id) AS INTEGER) > 0)")


def global_avg_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.global_avg_delay(pings(spark, tables_dir))


GLOBAL_AVG_DELAY_SQL = "SELECT avg(delay) AS avg_delay FROM pings"


def line_day_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.line_day_delay(pings(spark, tables_dir), R.zone)


LINE_DAY_DELAY_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT line_id, local_date, avg(delay) AS avg_delay FROM pl GROUP BY line_id, local_date"""


def delay_dates_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_dates_per_line(pings(spark, tables_dir), R.zone)


DELAY_DATES_PER_LINE_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT line_id, local_date, avg(delay) AS avg_delay FROM pl
WHERE {NUMBERED_LINE_SQL}
GROUP BY line_id, local_date HAVING avg(delay) > (SELECT avg(delay) FROM pings)
ORDER BY line_id, local_date"""


def operator_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.operator_delay(pings(spark, tables_dir))


OPERATOR_DELAY_SQL = """SELECT operator, avg(delay) AS avg_delay FROM pings GROUP BY operator
ORDER BY avg_delay NULLS FIRST, operator NULLS FIRST"""


def line_mean_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.line_mean_delay(pings(spark, tables_dir))


LINE_MEAN_DELAY_SQL = """SELECT line_id, avg(delay) AS avg_delay, count(*) AS pings FROM pings
GROUP BY line_id ORDER BY avg_delay NULLS FIRST, line_id NULLS FIRST"""


def pings_above_line_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.pings_above_line_mean(pings(spark, tables_dir))


PINGS_ABOVE_LINE_MEAN_SQL = """WITH m AS (SELECT line_id, avg(delay) AS line_avg_delay FROM pings
  WHERE line_id IS NOT NULL GROUP BY line_id)
SELECT p.*, m.line_avg_delay FROM pings p JOIN m USING (line_id)
WHERE p.delay IS NOT NULL AND p.delay > m.line_avg_delay"""


def late_pings_per_line_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.late_pings_per_line_day(pings(spark, tables_dir), R.zone)


LATE_PINGS_PER_LINE_DAY_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT line_id, local_date, count(*) AS late_pings FROM pl
WHERE {NUMBERED_LINE_SQL} AND delay > (SELECT avg(delay) FROM pings)
GROUP BY line_id, local_date ORDER BY line_id, local_date"""


def delay_quantiles_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_quantiles_per_line(pings(spark, tables_dir))


def delay_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_rollup(pings(spark, tables_dir), R.zone)


DELAY_ROLLUP_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT CASE grouping(operator, line_id, local_hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'line'
         WHEN 3 THEN 'operator' ELSE 'total' END AS level,
  operator, line_id, local_hour, count(*) AS pings, avg(delay) AS avg_delay
FROM pl GROUP BY ROLLUP (operator, line_id, local_hour)"""


def delay_histogram_per_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_histogram_per_operator(pings(spark, tables_dir), 60)


DELAY_HISTOGRAM_PER_OPERATOR_SQL = """WITH b AS (
  SELECT operator, CAST(floor(delay / 60) * 60 AS INTEGER) AS bucket FROM pings WHERE delay IS NOT NULL)
SELECT operator, bucket, count(*) AS pings,
  count(*) / sum(count(*)) OVER (PARTITION BY operator) AS share
FROM b GROUP BY operator, bucket"""


def on_time_share_per_line_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.on_time_share_per_line_day(pings(spark, tables_dir), -60, 300, R.zone)


ON_TIME_SHARE_PER_LINE_DAY_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT line_id, local_date, count(*) AS pings,
  count(*) FILTER (WHERE delay BETWEEN -60 AND 300) AS on_time,
  count(*) FILTER (WHERE delay < -60) AS early_n,
  count(*) FILTER (WHERE delay > 300) AS late_n,
  count(*) FILTER (WHERE delay BETWEEN -60 AND 300) / count(*) AS share
FROM pl WHERE delay IS NOT NULL GROUP BY line_id, local_date"""


def unusual_line_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.unusual_line_days(pings(spark, tables_dir), 2.0, R.zone)


UNUSUAL_LINE_DAYS_SQL = f"""WITH {PINGS_LOCAL_SQL},
d AS (SELECT line_id, local_date, avg(delay) AS avg_delay FROM pl GROUP BY line_id, local_date),
k AS (SELECT * FROM d WHERE avg_delay IS NOT NULL AND line_id IS NOT NULL),
s AS (SELECT line_id, avg(avg_delay) AS mu, stddev_pop(avg_delay) AS sd, count(*) AS n FROM k
      GROUP BY line_id HAVING count(*) >= 3 AND stddev_pop(avg_delay) > 0)
SELECT line_id, local_date, avg_delay, mu, sd, (avg_delay - mu) / sd AS score
FROM k JOIN s USING (line_id) WHERE abs((avg_delay - mu) / sd) > 2.0"""


def line_punctuality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.line_punctuality_trend(pings(spark, tables_dir), -60, 300, 7, R.zone)


LINE_PUNCTUALITY_TREND_SQL = f"""WITH {PINGS_LOCAL_SQL},
d AS (SELECT line_id, local_date, count(*) AS pings,
        count(*) FILTER (WHERE delay BETWEEN -60 AND 300) AS on_time FROM pl
      WHERE delay IS NOT NULL AND line_id IS NOT NULL GROUP BY line_id, local_date)
SELECT line_id, local_date, pings, on_time, on_time / pings AS share,
  sum(on_time) OVER w / sum(pings) OVER w AS rolling_share
FROM d WINDOW w AS (PARTITION BY line_id ORDER BY local_date
                    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""
