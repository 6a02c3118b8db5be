"""Numbering the rows of a table that is too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avlkit.llm.tables import stored


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds position, from 0 in each group, and size, the rows of the group, in place of columns of these names.

    Rows are sorted by ranges over all tasks. A group may span many of them: each task's
    rows are counted, and what the tasks before it hold is added. Nulls come first, as a
    group of their own and within a group; equal rows follow each other in any order.
    """
    rows = rows.drop("position", "size", "_at", "_task")
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(placed.withColumn("_at", F.monotonically_increasing_id()), "sorted")
    # The upper bits of _at are the task, the lower ones the row within it.
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    counts = placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_of")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tasks = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(tasks.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("_group", "_of", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tasks).alias("size"))
    found = placed.join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_of")))
    return found.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("position"), "size")
