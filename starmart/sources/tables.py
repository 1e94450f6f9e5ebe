"""Parquet inputs read with declared schemas.

A declared schema skips inference and pins every type. Parquet may widen some physical types when a
reader schema is given, so the stored schema (read from file footers only) is compared with the
declared one first and a mismatch in names or types fails the job instead of being coerced.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.session import table_path


class SchemaMismatch(ValueError):
    """Stored columns or types differ from the declared schema."""


def _describe(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, ddl: str, check: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with the schema of ``ddl``; fail when the stored schema differs."""
    declared = schemas.schema_of(ddl)
    if check:
        stored = spark.read.parquet(path).schema
        if _describe(stored) != _describe(declared):
            raise SchemaMismatch(
                f"{path}: stored columns {_describe(stored)} differ from declared {_describe(declared)}")
    return spark.read.schema(declared).parquet(path)


# What a reader returns for a column that a file lacks, by type; no real value looks like this.
_ABSENT = {"string": "no such column in this file", "double": -1.7976931348623157e308}


def read_every_file_declared(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """As :func:`read_declared`, but each single file must have the declared columns and types.

    Spark compares the footers of all files in a distributed job, which finds other types and further
    columns. A file that lacks a text or double column would pass for one full of NULLs; here such a column
    reads as a marker instead, and the marker stops the job that reads the table.
    """
    declared = schemas.schema_of(ddl)
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: the types of a column differ between files") from error
    if _describe(stored) != _describe(declared):
        raise SchemaMismatch(f"{path}: stored columns {_describe(stored)} differ from declared {_describe(declared)}")

    def marked(field: T.StructField) -> T.StructField:
        marker = _ABSENT.get(field.dataType.simpleString())
        text = f"'{marker}'" if isinstance(marker, str) else f"{marker!r}D"
        return field if marker is None else T.StructField(field.name, field.dataType, True, {"EXISTS_DEFAULT": text})

    def present(field: T.StructField):
        marker = _ABSENT.get(field.dataType.simpleString())
        error = F.raise_error(F.lit(f"a file of {path} lacks column {field.name}")).cast(field.dataType)
        return F.col(field.name) if marker is None else F.when(F.col(field.name) == F.lit(marker), error).otherwise(F.col(field.name)).alias(field.name)

    rows = spark.read.schema(T.StructType([marked(f) for f in declared])).parquet(path)
    return rows.select(*[present(f) for f in declared])


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs of the warehouse as DataFrames."""

    arrivals: DataFrame
    codebook_lines: DataFrame
    demographics: DataFrame
    airports: DataFrame
    temperature_readings: DataFrame


def read_input(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw input table ``name`` stored as ``{root}/{name}.parquet``."""
    return read_declared(spark, table_path(root, name), schemas.RAW_DDL[name], check=check)


def read_inputs(spark: SparkSession, root: str, check: bool = True) -> RawInputs:
    """Read the five raw inputs stored as ``{root}/{name}.parquet``."""
    return RawInputs(**{name: read_input(spark, root, name, check) for name in schemas.RAW_DDL})
