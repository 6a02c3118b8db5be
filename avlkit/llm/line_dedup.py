"""Removing lines that many documents share.

The index of lines is a set of sorted runs in levels. A new batch of documents adds a run
of its own; when a level holds too many runs, they are merged into one run of the next
level. So a batch writes little more than its own lines, and a lookup reads few runs. A run
holds, for each distinct line of its documents, a hash and the number of documents with it,
ordered by the hash.

A batch is merged against the runs first, and adds only lines that none of them knows to be
common: those are decided, however many more documents have them. The other lines are counted
on, and looked up once all batches are in, as the last batch can still make a line of the
first one common.

Everything here is DataFrame functions; texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avlkit.config import fresh_subdir
from avlkit.llm.text import WHITE_SPACE, row_key

MIN_DOCUMENTS = 10
MIN_CHARS = 1
RUNS_PER_LEVEL = 3
BATCHES = 4

_RUN_SCHEMA = "line LONG, check INT, documents LONG"


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case. lower() does the same on ASCII text, and faster."""
    capitals = "".join(map(chr, range(65, 91)))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, capitals, capitals.lower())
    )


def line_key(line: Column) -> Column:
    """What two lines must share to count as equal: the line without outer white space and ASCII case."""
    return _lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _line_hashes(text: Column, min_chars: int) -> Column:
    """For each line its hashes, or null where its key is shorter than min_chars."""

    def of(line: Column) -> Column:
        key = line_key(line)
        return F.when(
            F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("line"), F.hash(key).alias("check"))
        )

    return F.transform(F.split(text, "\n", -1), of)


@dataclass
class LineRuns:
    """The sorted runs of an index, by level; each run is a Parquet folder below root.

    A line is common from min_documents documents on.
    """

    spark: SparkSession
    root: str
    min_documents: int = MIN_DOCUMENTS
    levels: list[list[str]] = field(default_factory=list)
    written: int = 0

    def rows(self) -> DataFrame:
        """The rows of all runs; a line has one row in each run that knows it."""
        paths = [path for level in self.levels for path in level]
        if not paths:
            return self.spark.range(0).selectExpr("id AS line", "CAST(id AS INT) AS check", "id AS documents")
        return self.spark.read.schema(_RUN_SCHEMA).parquet(*paths)

    def add(self, rows: DataFrame) -> None:
        """Adds a batch's rows (line, check, documents) as a run, without the lines that a run already knows to be common."""
        known = self.rows().where(F.col("documents") >= self.min_documents).select("line", "check").distinct()
        self._write(_counted(rows).join(known.hint("merge"), ["line", "check"], "left_anti"), 0)

    def _write(self, counted: DataFrame, level: int) -> None:
        """Writes a run of the level, and merges the level into one run of the next when it is full."""
        path = f"{self.root}/level{level}-run{self.written}"
        self.written += 1
        counted.sortWithinPartitions("line", "check").write.parquet(path)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)
        if len(self.levels[level]) >= RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._write(_counted(self.spark.read.schema(_RUN_SCHEMA).parquet(*full)), level + 1)

    def common(self) -> DataFrame:
        """The lines (line, check) that at least min_documents of the indexed documents have."""
        return _counted(self.rows()).where(F.col("documents") >= self.min_documents).select("line", "check")


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy("line", "check").agg(F.sum("documents").alias("documents"))


def index_lines(runs: LineRuns, docs: DataFrame, min_chars: int = MIN_CHARS) -> None:
    """Adds a batch of documents to the runs; a line counts once for each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select(F.explode(F.array_distinct(_line_hashes(text, min_chars))).alias("at")).where("at is not null")
    runs.add(lines.select("at.*", F.lit(1).cast("long").alias("documents")))


def drop_common_lines(runs: LineRuns, docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without the lines that are common among the indexed documents.

    Returns all columns of docs, text with the lines that stay, and n_lines and n_dropped,
    the lines before and those taken out. A null text is one empty line and comes back as
    an empty text. Columns of docs named n_lines or n_dropped are replaced. Rows that repeat
    an id or are equal in full are each cleaned and kept.
    """
    docs = row_key(docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce(F.col("text"), F.lit(""))), "doc_id", "text")
    lines = docs.select("doc_id", "row_key", F.posexplode(_line_hashes(F.col("text"), min_chars)).alias("at_line", "at"))
    hits = (
        lines.where("at is not null")
        .select("doc_id", "row_key", "at_line", "at.line", "at.check")
        .join(runs.common(), ["line", "check"], "left_semi")
        .groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
        .agg(F.array_sort(F.collect_set("at_line")).alias("_hits"))
    )
    # Taking whole stretches between dropped lines keeps the work linear in the lines.
    kept = F.expr(
        """flatten(transform(sequence(0, size(_hits)), i -> slice(_lines,
             if(i = 0, 0, _hits[i - 1] + 1) + 1,
             if(i = size(_hits), size(_lines), _hits[i]) - if(i = 0, 0, _hits[i - 1] + 1))))"""
    )
    joined = docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row_key") == F.col("_key")), "left")
    return (
        joined.withColumn("_lines", F.split("text", "\n", -1))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_hits"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_hits").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .drop("_lines", "_hits", "_id", "_key", "row_key")
    )


def dedupe_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, batches: int = BATCHES
) -> DataFrame:
    """Indexes a whole table, batch by batch, and drops its common lines; see drop_common_lines."""
    spark = docs.sparkSession
    runs = LineRuns(spark, fresh_subdir(spark, "line-runs"), min_documents)
    for batch in range(batches):
        index_lines(runs, docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)) == batch), min_chars)
    return drop_common_lines(runs, docs, min_chars)
