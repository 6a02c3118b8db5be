"""The raw feed: headerless comma-separated ping files, cleaned, parsed and validated.

Two entry points exist. ``read_ping_files`` scans a folder tree of delivered files
with Spark's CSV reader and the fixed schema. The record pipeline (``clean_feed_records``
-> ``parse_feed_records`` -> ``split_good_and_quarantine``) works on a table of raw text
lines with their file and line number, in batch or as a stream, and accounts for every
record: each lands in exactly one of the good table and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from avlkit.schema import PING_COLUMNS, PING_FIELDS, ping_schema_with

# Glob on the file name that selects feed files: the name contains '.csv'
# ('avl.20130115.csv', rotated 'avl.20130115.csv.1'); 'notes.txt' is ignored.
FEED_FILE_GLOB = "*.csv*"

CORRUPT_COLUMN = "corrupt_record"

N_FIELDS = len(PING_FIELDS)

# Text accepted for whole-number and decimal fields; anything else is a bad field.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_feed_file(file_path: Column | str) -> Column:
    """True when the last segment of the path contains '.csv'."""
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.element_at(F.split(p, "/"), -1).contains(".csv")


def _feed_text(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all feed files at any depth, without the carriage returns before line ends."""
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", FEED_FILE_GLOB)
        .option("lineSep", "\n").text(root)
    )
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"), F.col("_metadata").alias("_file"))


def _without_mark(value: Column) -> Column:
    """Text without a byte-order mark at its start."""
    return F.regexp_replace(value, "^\ufeff", "")


def read_ping_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed pings from every feed file under ``root``, at any folder depth.

    One row per line that is not empty, of any width; lines of white space are corrupt
    rows. The schema is fixed, never inferred, and every comma separates fields. A field
    that does not parse as its type becomes null and the whole line is kept in
    ``corrupt_record``; so are lines with missing or extra fields.
    """
    records = _feed_text(spark, root).select(_without_mark(F.col("value")).alias("record"))
    parsed = parse_records(records.filter("record != ''"))
    return parsed.select(*PING_COLUMNS, F.when(F.col("corrupt"), F.col("record")).alias(CORRUPT_COLUMN))


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw text lines of every feed file under ``root``: file_path, line_no, modified_at, value.

    file_path is relative to ``root``; blank and repeated lines are kept. A byte-order mark
    is taken off a file's first line only; further down it is part of the text.
    A large file is read in blocks by many tasks. Lines are numbered within their block,
    and then moved up by the number of lines in the blocks before it.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getRawPath().rstrip("/") + "/"
    path = F.col("_file.file_path")
    below = F.substring(path, F.locate(folder, path) + len(folder), F.length(path))
    lines = _feed_text(spark, root).select(
        F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("file_path"), F.col("_file.file_modification_time").alias("modified_at"),
        F.col("_file.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_order"), "value",
    )
    in_block = Window.partitionBy("file_path", "_block").orderBy("_order")
    sizes = lines.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("file_path", "_block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    line_no = (F.col("_at") + F.col("_before")).cast("int")
    value = F.when(line_no == 1, _without_mark(F.col("value"))).otherwise(F.col("value"))
    return (
        lines.withColumn("_at", F.row_number().over(in_block)).join(sizes, ["file_path", "_block"])
        .select("file_path", line_no.alias("line_no"), "modified_at", value.alias("value"))
    )


def clean_feed_records(feed_lines: DataFrame) -> DataFrame:
    """Records from raw feed lines: feed files only, non-ASCII removed, split on whitespace.

    One row per non-empty piece with its 1-based position within the line. Blank and
    whitespace-only lines give no row; two records joined by a space give two rows.
    The record text is otherwise unchanged.
    """
    ascii_only = F.regexp_replace(F.col("value"), r"[^\x00-\x7F]", "")
    stripped = F.regexp_replace(ascii_only, r"^\s+|\s+$", "")
    pieces = F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\s+"))
    return (
        feed_lines.filter(is_feed_file("file_path"))
        .select("file_path", "line_no", F.posexplode(pieces).alias("_pos", "record"))
        .select("file_path", "line_no", (F.col("_pos") + 1).cast("int").alias("piece"), "record")
    )


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                      F.try_to_date(raw, "yyyy-MM-dd"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))
    return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast(dtype))


def parse_records(records: DataFrame) -> DataFrame:
    """Typed ping columns for each record, plus ``n_fields`` and the reason flags.

    Every comma separates fields. An empty field is null and fine; a non-empty field
    that fails its type is null and makes the record corrupt, as do missing and extra
    fields. String fields keep their text exactly.
    """
    fields = F.split(F.col("record"), ",", -1)
    staged = records.withColumns({"_f": fields, "n_fields": F.size(fields)})
    typed, bad = {}, []
    for i, (name, dtype) in enumerate(PING_FIELDS):
        raw = F.get(F.col("_f"), i)
        value = F.when(raw == "", F.lit(None)).otherwise(_typed(raw, dtype)).cast(dtype)
        typed[name] = value
        bad.append(F.coalesce((raw != "") & value.isNull(), F.lit(False)))
    bad_field = bad[0]
    for b in bad[1:]:
        bad_field = bad_field | b
    out = staged.withColumns(typed).withColumn("bad_field", bad_field).drop("_f")
    return out.withColumn(
        "corrupt", (F.col("n_fields") != N_FIELDS) | F.col("bad_field")
    )


def parse_feed_records(records: DataFrame) -> DataFrame:
    """Cleaned records parsed into the fifteen typed ping columns, with a ``corrupt`` flag."""
    return parse_records(records).select("file_path", "line_no", "piece", *PING_COLUMNS, "corrupt")


def quarantine_reason() -> Column:
    """First failing check of a parsed record, null for a good one."""
    n = F.col("n_fields")
    return (
        F.when(F.col("ts_us").isNull(), "no_timestamp")
        .when(n < N_FIELDS, "too_few_fields")
        .when(n > N_FIELDS, "too_many_fields")
        .when(F.col("bad_field"), "bad_field")
    )


def split_good_and_quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good pings, quarantine) from the output of ``parse_records``.

    Quarantine: corrupt records and records without a timestamp, with their cleaned
    text and the first reason. Good: every other record as fifteen typed columns. The
    reason column decides both sides, so each record lands in exactly one.
    """
    flagged = parsed.withColumn("reason", quarantine_reason())
    quarantine = flagged.filter(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "piece", "record", "reason", "ts_us"
    )
    good = flagged.filter(F.col("reason").isNull()).select(
        "file_path", "line_no", "piece", *PING_COLUMNS
    )
    return good, quarantine


def quarantine_bad_records(feed_lines: DataFrame) -> DataFrame:
    """The quarantine of the feed: one row per bad record with the first reason."""
    _, quarantine = split_good_and_quarantine(parse_records(clean_feed_records(feed_lines)))
    return quarantine.drop("ts_us")


def store_good_and_bad(feed_lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes every record of the feed once and returns the two stored tables, (good pings, quarantine).

    The records are parsed once and written in one job, into ``path``/bad=false and
    ``path``/bad=true, so the two tables cannot disagree.
    """
    records = parse_records(clean_feed_records(feed_lines)).withColumn("reason", quarantine_reason())
    records = records.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
    records.withColumn("bad", F.col("reason").isNotNull()).write.partitionBy("bad").parquet(path)
    keys = ["file_path", "line_no", "piece"]
    schema = T.StructType([*records.schema.fields, T.StructField("bad", T.BooleanType())])
    stored = feed_lines.sparkSession.read.schema(schema).parquet(path)
    return stored.filter(~F.col("bad")).select(*keys, *PING_COLUMNS), stored.filter("bad").select(*keys, "record", "reason")


def good_feed_pings(feed_lines: DataFrame) -> DataFrame:
    """The typed pings of every good record of the feed, repeats included."""
    good, _ = split_good_and_quarantine(parse_records(clean_feed_records(feed_lines)))
    return good


def feed_file_audit(feed_lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, blank lines, records, good and corrupt records, non-ASCII lines.

    Ignored files (name without '.csv') report only their line count and time. Per-line
    figures and per-record figures are aggregated separately to one row per file and
    joined; both sides are as small as the number of files.
    """
    lines = feed_lines.withColumn("_feed", is_feed_file("file_path"))
    ascii_only = F.regexp_replace(F.col("value"), r"[^\x00-\x7F]", "")
    blank = F.regexp_replace(ascii_only, r"\s", "") == ""
    per_line = lines.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"),
        (~F.max("_feed")).alias("ignored"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_feed") & blank).alias("blank"),
        F.count_if(F.col("_feed") & F.col("value").rlike(r"[^\x00-\x7F]")).alias("non_ascii"),
    )
    parsed = parse_records(clean_feed_records(feed_lines)).withColumn("reason", quarantine_reason())
    per_record = parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("corrupt"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        per_line.join(per_record, "file_path", "left")
        .select(
            "file_path", "modified_at", "ignored", "lines", "blank",
            F.coalesce("records", zero).alias("records"),
            (F.coalesce("records", zero) - F.coalesce("corrupt", zero)).alias("good"),
            F.coalesce("corrupt", zero).alias("corrupt"),
            "non_ascii",
        )
    )


def late_feed_records(feed_lines: DataFrame, block_lines: int = 65_536) -> DataFrame:
    """Good records whose time is below the largest time of all earlier records of the same file.

    One delivered file can hold a large share of all records, so the running maximum
    is not computed in one window per file. Each file is cut into blocks of
    ``block_lines`` lines: a window inside each block gives the maximum of earlier
    records of the block, and a window over the per-block maxima (one row per block)
    gives the maximum of all earlier blocks.
    """
    good = good_feed_pings(feed_lines).select("file_path", "line_no", "piece", "ts_us")
    good = good.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)))
    w_in = (Window.partitionBy("file_path", "_block").orderBy("line_no", "piece")
            .rowsBetween(Window.unboundedPreceding, -1))
    staged = good.withColumn("_in_block", F.max("ts_us").over(w_in))
    blocks = good.groupBy("file_path", "_block").agg(F.max("ts_us").alias("_bmax"))
    w_blocks = (Window.partitionBy("file_path").orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_before", F.max("_bmax").over(w_blocks)).drop("_bmax")
    prior = F.greatest("_in_block", "_before")
    return (
        staged.join(blocks, ["file_path", "_block"])
        .withColumn("_prior", prior)
        .filter(F.col("ts_us") < F.col("_prior"))
        .select("file_path", "line_no", "piece", "ts_us",
                (F.col("_prior") - F.col("ts_us")).alias("behind_us"))
    )


def feed_delivery_latency(feed_lines: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """How long after its newest report each feed file was delivered.

    Per feed file (ignored files excluded): good records, the newest report time
    among them, the file's modification time, ``latency_h`` = hours from the newest
    report to the modification time, and ``late`` when that exceeds ``late_hours``.
    Files without a good record have null times and are never late.
    """
    good = good_feed_pings(feed_lines)
    per_file = good.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"), F.max("ts_us").alias("last_report_us"))
    files = (
        feed_lines.filter(is_feed_file("file_path"))
        .groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    )
    latency = (F.unix_micros("modified_at") - F.col("last_report_us")) / F.lit(3_600_000_000.0)
    return (
        files.join(per_file, "file_path", "left")
        .select("file_path", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                "last_report_us", "modified_at", latency.alias("latency_h"))
        .withColumn("late", F.coalesce(F.col("latency_h") > F.lit(late_hours), F.lit(False)))
    )
