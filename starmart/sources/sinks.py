"""Parquet sinks and read-back of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas

# Setting for how many files a task may write at once, instead of sorting its rows by folder first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an unpartitioned table, replacing an earlier copy by default."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False) -> None:
    """Write a table partitioned by ``columns``.

    Rows are first rebalanced on the partition columns so each partition folder gets a few
    well-sized files instead of one small file per task and day. With ``dynamic`` an overwrite
    replaces only the partitions present in ``df``; without it the whole table, whatever the session's
    own setting is.
    """
    writer = df.hint("rebalance", *columns).write.mode(mode).partitionBy(*columns)
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def append_by_folder(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append rows read from a table partitioned by ``columns`` to another such table, without a shuffle.

    The rows come folder by folder, so each task has only a few folders to write and keeps their files open
    side by side. One with more than a hundred sorts the rest of its rows.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "100")
    try:
        df.write.mode("append").partitionBy(*columns).parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def read_stored(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read a stored table back; with ``ddl`` its declared schema is used (partition columns too).

    A declared schema also makes an empty partitioned table readable.
    """
    if ddl is None:
        return spark.read.parquet(path)
    return spark.read.schema(schemas.schema_of(ddl)).parquet(path)
