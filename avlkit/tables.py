"""Reading the stored tables of a data folder.

Every table is one Parquet data set named after the table inside a folder. Tables
are read with their declared schema, so Spark does not launch a job to read file
footers and infer one (over thousands of files that is a pass of its own). Reads
declare no filter or projection; Catalyst pushes those from the query into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avlkit.schema import TABLE_SCHEMAS

TABLES = tuple(TABLE_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_pings(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ping table: the fifteen feed columns, one row per report."""
    return read_table(spark, folder, "pings")
