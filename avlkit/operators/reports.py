"""Report plumbing: labelling and stacking per-area results, ordering, and capped views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_areas(per_area: dict[str, DataFrame]) -> DataFrame:
    """Label each area's result with its ``area`` and stack them, keeping duplicates (UNION ALL)."""
    parts = [df.withColumn("area", F.lit(label)) for label, df in per_area.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ascending(keys: list[str | Column]) -> list[Column]:
    return [F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys]


def order_report(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Sort a report ascending on ``keys``, nulls first; text keys sort as text ('10' before '2')."""
    return df.orderBy(*_ascending(keys))


def report_head(df: DataFrame, keys: list[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows of a report in ``keys`` order.

    Spark plans an ordered limit as a per-task top-n followed by a merge of at most
    ``n`` rows per task, so no full sort of the report happens. ``keys`` should order
    the report totally for the head to be well defined.
    """
    return df.orderBy(*_ascending(keys)).limit(n)
