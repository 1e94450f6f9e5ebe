"""Staging jobs: read each raw input in the shape it arrives in and store it as Parquet.

Each job reads with an explicit schema (no inference pass over the data), writes the staged table,
and returns it read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.plans.climate.series import typed_readings
from starmart.sources.delimited import read_delimited
from starmart.sources.tables import read_every_file_declared
from starmart.sources.text import read_text_lines


def _stage(df: DataFrame, staged_path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(staged_path)
    return df.sparkSession.read.parquet(staged_path)


def ingest_arrivals(spark: SparkSession, path: str, staged_path: str) -> DataFrame:
    """Arrival records read with their declared 28-column schema and staged unchanged.

    A file whose columns or types differ from the declared schema fails the job.
    """
    return _stage(read_every_file_declared(spark, path, schemas.ARRIVALS_DDL), staged_path)


def ingest_demographics(spark: SparkSession, path: str, staged_path: str) -> DataFrame:
    """City demographics from semicolon-separated text with a header, as text columns renamed to
    snake case (``Median Age`` becomes ``median_age``, ``Foreign-born`` ``foreign_born``)."""
    header = schemas.DEMOGRAPHICS_HEADER
    df = read_delimited(spark, path, sep=";", columns=list(header), rename=header)
    return _stage(df, staged_path)


def ingest_airports(spark: SparkSession, path: str, staged_path: str) -> DataFrame:
    """Airfields from comma-separated text with a header, as text columns; quoted commas survive."""
    df = read_delimited(spark, path, sep=",", columns=schemas.column_names(schemas.AIRPORTS_DDL))
    return _stage(df, staged_path)


def ingest_temperatures(spark: SparkSession, path: str, staged_path: str) -> DataFrame:
    """Temperature readings from comma-separated text with a header, typed: ``dt`` a date,
    temperatures doubles (NaN read as NULL), coordinates signed degrees."""
    names = schemas.column_names(schemas.TEMPERATURE_DDL)
    text = read_delimited(spark, path, sep=",", columns=names)
    numeric = text.select(*[text[c].try_cast("double").alias(c)
                            if c.startswith("average_temperature") else text[c] for c in names])
    return _stage(typed_readings(numeric), staged_path)


def ingest_codebook(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Code book text files as numbered lines (``file``, ``line_no``, ``line``)."""
    return read_text_lines(spark, paths)
