"""Ranks and shares over already aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_cols: Sequence[str], value_col: str,
                name: str = "rank") -> DataFrame:
    """Add ``name``: 1 plus the number of rows in the partition with a greater ``value_col``.

    Meant for aggregated rows (one per group member), so a window partition holds one group's
    members, never raw records.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.col(value_col).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))


def dense_share(df: DataFrame, partition_cols: Sequence[str], value_col: str,
                name: str = "share") -> DataFrame:
    """Add ``name``: ``value_col`` divided by its total within the partition."""
    w = Window.partitionBy(*partition_cols)
    return df.withColumn(name, F.col(value_col) / F.sum(value_col).over(w))
