"""Intermediate results that outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.session import shared_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, which all executors share."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
