"""Text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of each file: ``file``, 1-based ``line_no`` and ``line``.

    Files are read whole (one task per file, which suits code books and other small text files) so
    that numbering follows file order without a global sort. Each file numbers its own lines. A
    carriage return before a line feed is dropped; empty lines count; a final line end does not start
    an extra line.
    """
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value"))
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    return (raw.where(F.length("value") > 0)
            .select("file", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
            .select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
