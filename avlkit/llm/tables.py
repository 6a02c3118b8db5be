"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from avlkit.config import fresh_subdir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written once and read back.

    What follows starts from the written table: it is neither computed again nor lost
    with an executor.
    """
    spark = rows.sparkSession
    path = fresh_subdir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
