"""Delimited text (CSV) readers and writers that keep every column as text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str | list[str], sep: str = ",",
                   columns: list[str] | None = None,
                   rename: Mapping[str, str] | None = None) -> DataFrame:
    """Read delimited text with a header; every column stays a string.

    Header names are taken as written (spaces and hyphens included) and renamed by ``rename``.
    ``columns`` fixes the expected header names: the reader gets an explicit all-string schema, so
    there is no inference pass over the data. Quoted fields may hold the separator; an empty field
    is NULL.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("multiLine", False).option("mode", "FAILFAST")
              .option("enforceSchema", False).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    df = reader.csv(path)
    if rename:
        df = df.select([F.col(f"`{c}`").alias(rename.get(c, c)) for c in df.columns])
    return df


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    header_names: Mapping[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text with a header, renaming columns by ``header_names``.

    Spaces at either end of a value are kept (Spark's writer trims them unless told otherwise).
    """
    if header_names:
        df = df.select([F.col(c).alias(header_names.get(c, c)) for c in df.columns])
    (df.write.mode(mode).option("header", True).option("sep", sep).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
