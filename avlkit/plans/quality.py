"""Named plans: exact repeats and the daily quality profile of the ping table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avlkit.config import fresh_subdir
from avlkit.operators import quality
from avlkit.plans.common import PINGS_LOCAL_SQL, R, pings


def exact_duplicate_pings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Report of repeated rows; the deduplicated ping table is written to ``output``.

    Without ``output`` the table goes to a new folder under the shared folder.
    """
    p = pings(spark, tables_dir)
    target = output or fresh_subdir(spark, "distinct-pings")
    quality.distinct_pings(p).write.mode("overwrite").parquet(target)
    return quality.exact_duplicate_pings(p)


EXACT_DUPLICATE_PINGS_SQL = """SELECT *, count(*) AS copies FROM pings GROUP BY ALL HAVING count(*) > 1"""


def ping_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ping_quality_profile(pings(spark, tables_dir), 7200, R.zone)


PING_QUALITY_PROFILE_SQL = f"""WITH {PINGS_LOCAL_SQL}
SELECT local_date, count(*) AS rows,
  count(*) FILTER (WHERE line_id IS NULL) AS null_line,
  count(*) FILTER (WHERE vehicle_journey_id IS NULL) AS null_journey,
  count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) AS null_position,
  count(*) FILTER (WHERE delay IS NULL) AS null_delay,
  count(*) FILTER (WHERE stop_id IS NULL) AS null_stop,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pl q WHERE q.local_date IS NOT DISTINCT FROM pl.local_date)) AS repeats,
  count(*) FILTER (WHERE abs(delay) > 7200) AS odd_delay,
  count(*) FILTER (WHERE time_frame IS NOT NULL AND time_frame <> local_date) AS day_mismatch
FROM pl GROUP BY local_date"""
