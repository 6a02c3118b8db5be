"""Streaming sinks with a durable checkpoint, and readers of what they wrote.

Append-only results use Spark's file sink, which commits each micro-batch exactly
once through its own log. Results that change (complete tables, per-key upserts) are
written by ``foreachBatch`` into one folder per micro-batch id, ``_batch=<id>``,
replacing that folder if the batch runs again after a failure; a replayed batch
therefore never duplicates rows. The readers below turn those folders into the
current table: the union (append), the newest batch (complete) or the newest row
per key (upsert, merge on read). They read finished batches only, those whose folder
has the ``_SUCCESS`` marker, so a table can be read while the stream writes to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch"
COMPACT_EVERY = 100
PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started for the first time inside keep their state in at most ``most`` partitions.

    Each trigger saves every partition of each operator's state, however little arrived.
    By default there are as many as ``spark.sql.shuffle.partitions``, which is sized to whole
    tables; state that is much smaller does with one for each core. The checkpoint keeps the
    number over restarts. The session's own setting is put back at the end.
    """
    before = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, min(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_CONF, before)


def write_stream(df: DataFrame, fmt: str, checkpoint: str, *, path: str | None = None, mode: str = "append",
                 partition_by: list[str] | None = None, name: str | None = None, available_now: bool = False,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start a stream into any built-in sink (``parquet``, ``console``, ``memory``, ...).

    The checkpoint is always set, so the query can be restarted where it stopped.
    ``available_now`` processes what is there and stops; ``processing_time`` sets a
    fixed trigger interval; neither gives Spark's default of back-to-back batches.
    """
    w = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    if path:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_file_sink(df: DataFrame, path: str, checkpoint: str, *, partition_by: list[str] | None = None,
                    available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files under ``path``; exactly once per micro-batch."""
    return write_stream(df, "parquet", checkpoint, path=path, partition_by=partition_by, name=name, available_now=available_now)


def batch_folder_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                        keys: list[str] | None = None, order: list[str] | None = None,
                        compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function writing each micro-batch to ``path/_batch=<id>``.

    ``transform`` may turn the micro-batch into its output first (for example, answer
    requests against a stored table). With the ``keys`` (and ``order``) of a keyed table,
    every ``compact_every``-th batch also writes a snapshot of the table, so that reading
    it takes no longer as the stream runs on.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        if keys and (batch_id + 1) % compact_every == 0:
            compact_upserted(batch.sparkSession, path, keys, order)
    return write


def start_batch_folders(df: DataFrame, path: str, checkpoint: str, *, mode: str = "update",
                        transform: Callable[[DataFrame], DataFrame] | None = None,
                        keys: list[str] | None = None, order: list[str] | None = None,
                        compact_every: int = COMPACT_EVERY, available_now: bool = True) -> StreamingQuery:
    """Run a stream in ``mode`` and write each micro-batch to its own folder under ``path``.

    Name the ``keys`` (and ``order``) of a table for ``read_upserted`` to have it compacted.
    """
    w = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_writer(path, transform, keys, order, compact_every))
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _finished(spark: SparkSession, path: str) -> list[int]:
    """The ids of the batches under a folder that are written completely, in order."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [(st.getPath(), st.getPath().getName()) for st in fs.listStatus(folder)]
    return sorted(int(name.split("=", 1)[1]) for at, name in names if name.startswith(f"{BATCH_COLUMN}=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(at, "_SUCCESS")))


def _read_batches(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    if not ids:
        raise FileNotFoundError(f"no finished batch under {path}")
    return spark.read.option("basePath", path).parquet(*[f"{path}/{BATCH_COLUMN}={i}" for i in ids])


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended by a batch-folder sink."""
    return _read_batches(spark, path, _finished(spark, path)).drop(BATCH_COLUMN)


def read_latest_complete(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete table written by a complete-mode batch-folder sink."""
    return _read_batches(spark, path, _finished(spark, path)[-1:]).drop(BATCH_COLUMN)


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _upsert_rows(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """The newest finished snapshot (if any) and the finished micro-batches after it, up to ``upto``."""
    ids = [i for i in _finished(spark, path) if upto is None or i <= upto]
    snapshots = [i for i in _finished(spark, _snapshots(path)) if upto is None or i <= upto]
    if not snapshots:
        return _read_batches(spark, path, ids)
    base = spark.read.parquet(f"{_snapshots(path)}/{BATCH_COLUMN}={snapshots[-1]}").withColumn(
        BATCH_COLUMN, F.lit(snapshots[-1]))
    later = [i for i in ids if i > snapshots[-1]]
    return base.unionByName(_read_batches(spark, path, later)) if later else base


def _winners(rows: DataFrame, keys: list[str], order: list[str] | None) -> DataFrame:
    rank_by = [F.col(c).desc_nulls_last() for c in (order or [])] + [F.col(BATCH_COLUMN).desc()]
    w = Window.partitionBy(*keys).orderBy(*rank_by)
    return (
        rows.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank", BATCH_COLUMN)
    )


def read_upserted(spark: SparkSession, path: str, keys: list[str],
                  order: list[str] | None = None) -> DataFrame:
    """The current keyed table of an update-mode sink: per key, the row that wins.

    By default the row of the newest micro-batch wins. With ``order`` the row that is
    greatest in those columns wins, whatever batch wrote it, so a late row never
    replaces a newer one. When ``compact_upserted`` has written a snapshot, only the
    newest snapshot and the micro-batches after it are read.
    """
    return _winners(_upsert_rows(spark, path), keys, order)


def compact_upserted(spark: SparkSession, path: str, keys: list[str],
                     order: list[str] | None = None) -> int | None:
    """Write the current keyed table as a snapshot, so later reads skip older micro-batches.

    The snapshot holds every micro-batch up to the newest one present when compaction
    starts and goes to ``<path>_snapshots/_batch=<that batch id>``; it counts once its
    ``_SUCCESS`` marker exists, so readers ignore an unfinished snapshot and compacting
    while the stream runs is safe. Returns the batch id of the snapshot. No folder is
    deleted.
    """
    finished = _finished(spark, path)
    if not finished:
        return None
    newest = finished[-1]
    if newest in _finished(spark, _snapshots(path)):
        return newest
    current = _winners(_upsert_rows(spark, path, upto=newest), keys, order)
    current.write.mode("overwrite").parquet(f"{_snapshots(path)}/{BATCH_COLUMN}={newest}")
    return newest
