"""Named plans: cleaning, parsing, validating and loading the raw feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from avlkit.config import fresh_subdir, shared_dir
from avlkit.sources import feed, load
from avlkit.plans.common import R, table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feed_lines")


def clean_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.clean_feed_records(_feed(spark, tables_dir))


# DuckDB: records of feed files; non-ASCII removed, split on runs of whitespace.
_CLEAN_SQL = r"""c AS (
  SELECT file_path, line_no,
    regexp_replace(regexp_replace(value, '[^\x00-\x7F]', '', 'g'), '^\s+|\s+$', '', 'g') AS s
  FROM feed_lines WHERE regexp_matches(file_path, '\.csv[^/]*$')
),
recs AS (
  SELECT file_path, line_no, CAST(unnest(generate_series(1, len(parts))) AS INTEGER) AS piece,
    unnest(parts) AS record
  FROM (SELECT *, regexp_split_to_array(s, '\s+') AS parts FROM c WHERE s <> '')
)"""

CLEAN_FEED_RECORDS_SQL = f"WITH {_CLEAN_SQL} SELECT * FROM recs"


def _field_sql(i: int, kind: str) -> tuple[str, str]:
    """DuckDB: (typed value, bad-field flag) of the i-th (1-based) field of a record."""
    f = f"(CASE WHEN {i} <= len(fs) THEN fs[{i}] END)"
    if kind == "string":
        typed = f"(CASE WHEN {f} <> '' THEN {f} END)"
    elif kind in ("int", "bigint"):
        typed = (f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') "
                 f"THEN TRY_CAST({f} AS {kind.upper()}) END)")
    elif kind == "double":
        typed = (f"(CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                 f"THEN TRY_CAST({f} AS DOUBLE) END)")
    else:
        typed = (f"(CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                 f"THEN TRY_CAST({f} AS DATE) END)")
    bad = f"coalesce({f} <> '' AND {typed} IS NULL, false)"
    return typed, bad


_KINDS = [("ts_us", "bigint"), ("line_id", "string"), ("direction", "int"), ("journey_id", "string"),
          ("time_frame", "date"), ("vehicle_journey_id", "bigint"), ("operator", "string"),
          ("congestion", "int"), ("longitude", "double"), ("latitude", "double"), ("delay", "int"),
          ("block_id", "int"), ("vehicle_id", "int"), ("stop_id", "int"), ("at_stop", "int")]
_TYPED = [(name, *_field_sql(i, kind)) for i, (name, kind) in enumerate(_KINDS, start=1)]

# DuckDB: every record typed, with its field count and whether a non-empty field failed.
_PARSED_SQL = f"""{_CLEAN_SQL},
parsed AS (
  SELECT file_path, line_no, piece, record, len(fs) AS n_fields,
    {", ".join(f"{t} AS {n}" for n, t, _ in _TYPED)},
    ({" OR ".join(b for _, _, b in _TYPED)}) AS bad_field
  FROM (SELECT *, string_split(record, ',') AS fs FROM recs)
),
flagged AS (
  SELECT *, CASE WHEN ts_us IS NULL THEN 'no_timestamp' WHEN n_fields < 15 THEN 'too_few_fields'
    WHEN n_fields > 15 THEN 'too_many_fields' WHEN bad_field THEN 'bad_field' END AS reason
  FROM parsed
)"""


def parse_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.parse_feed_records(feed.clean_feed_records(_feed(spark, tables_dir)))


PARSE_FEED_RECORDS_SQL = f"""WITH {_PARSED_SQL}
SELECT file_path, line_no, piece, {", ".join(n for n, _, _ in _TYPED)},
  (n_fields <> 15 OR bad_field) AS corrupt FROM parsed"""


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the feed's good pings and its quarantine; returns the stored quarantine."""
    _, quarantine = feed.store_good_and_bad(_feed(spark, tables_dir), fresh_subdir(spark, "feed-records"))
    return quarantine


QUARANTINE_BAD_RECORDS_SQL = f"""WITH {_PARSED_SQL}
SELECT file_path, line_no, piece, record, reason FROM flagged WHERE reason IS NOT NULL"""


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_file_audit(_feed(spark, tables_dir))


FEED_FILE_AUDIT_SQL = rf"""WITH {_PARSED_SQL},
per_line AS (
  SELECT file_path, max(modified_at) AS modified_at,
    NOT bool_or(regexp_matches(file_path, '\.csv[^/]*$')) AS ignored, count(*) AS lines,
    count(*) FILTER (WHERE regexp_matches(file_path, '\.csv[^/]*$')
      AND regexp_replace(regexp_replace(value, '[^\x00-\x7F]', '', 'g'), '\s', '', 'g') = '') AS blank,
    count(*) FILTER (WHERE regexp_matches(file_path, '\.csv[^/]*$')
      AND regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii
  FROM feed_lines GROUP BY file_path
),
per_rec AS (SELECT file_path, count(*) AS records, count(*) FILTER (WHERE reason IS NOT NULL) AS corrupt
  FROM flagged GROUP BY file_path)
SELECT file_path, CAST(modified_at AS TIMESTAMP) AS modified_at, ignored, lines, blank,
  coalesce(records, 0) AS records, coalesce(records, 0) - coalesce(corrupt, 0) AS good,
  coalesce(corrupt, 0) AS corrupt, non_ascii
FROM per_line LEFT JOIN per_rec USING (file_path)"""


def late_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_feed_records(_feed(spark, tables_dir))


LATE_FEED_RECORDS_SQL = f"""WITH {_PARSED_SQL},
g AS (SELECT file_path, line_no, piece, ts_us,
  max(ts_us) OVER (PARTITION BY file_path ORDER BY line_no, piece
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM flagged WHERE reason IS NULL)
SELECT file_path, line_no, piece, ts_us, prior - ts_us AS behind_us FROM g WHERE ts_us < prior"""


def load_ping_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load the feed of ``tables_dir`` into ``output``/pings and ``output``/quarantine.

    Without ``output`` the tables go to a folder below the shared folder that is fixed
    for the input folder, so running the plan again overwrites the same dates.
    """
    if output is None:
        tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:10]
        output = f"{shared_dir(spark)}/ping-load-{tag}"
    return load.load_feed(_feed(spark, tables_dir), f"{output}/pings", f"{output}/quarantine", R.zone)


LOAD_PING_TABLE_SQL = f"""WITH {_PARSED_SQL}
SELECT CAST(timezone('{R.zone}', to_timestamp(ts_us // 1000000)) AS DATE) AS local_date,
  count(*) FILTER (WHERE reason IS NULL) AS pings, count(*) FILTER (WHERE reason IS NOT NULL) AS corrupt
FROM flagged GROUP BY ALL"""


def feed_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_delivery_latency(_feed(spark, tables_dir), 24.0)


FEED_DELIVERY_LATENCY_SQL = rf"""WITH {_PARSED_SQL},
g AS (SELECT file_path, count(*) AS records, max(ts_us) AS last_report_us FROM flagged
      WHERE reason IS NULL GROUP BY file_path),
f AS (SELECT file_path, max(modified_at) AS modified_at FROM feed_lines
      WHERE regexp_matches(file_path, '\.csv[^/]*$') GROUP BY file_path)
SELECT file_path, coalesce(records, 0) AS records, last_report_us, CAST(modified_at AS TIMESTAMP) AS modified_at,
  (epoch_us(modified_at) - last_report_us) / 3600000000.0 AS latency_h,
  coalesce((epoch_us(modified_at) - last_report_us) / 3600000000.0 > 24.0, false) AS late
FROM f LEFT JOIN g USING (file_path)"""
