"""Data-quality metric tables: many counts in one pass, one row per metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_where(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1))).cast("long")


def metrics_table(row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (metric, value) rows."""
    stacked = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return row.selectExpr(f"stack({len(names)}, {stacked}) AS (metric, value)")
