"""Random samples that do not depend on how the input is split into tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_stored_rows(stored: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of a table read from Parquet files, kept independently with probability ``fraction``.

    A row's draw is a hash of its file's name, its place in the file and ``seed``. So equal rows draw apart, and a
    rerun gives the same sample whatever the cluster or the size of its splits.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index").cast("double") / 2.0**64 + 0.5
    return stored.where(draw < fraction)
