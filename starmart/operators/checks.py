"""Checks for any tables: row counts, keys between tables, and columns that must not be NULL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def required(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``df`` with a guard on ``columns`` (by default all): reading a NULL there stops the job with an error.

    The guard is part of the plan, so a job that writes the table fails before it commits a row.
    """
    columns = df.columns if columns is None else columns

    def guarded(name: str, typ: T.DataType):
        error = F.raise_error(F.lit(f"NULL in required column {name}")).cast(typ)
        return F.when(F.col(name).isNotNull(), F.col(name)).otherwise(error).alias(name)

    return df.select(*[guarded(f.name, f.dataType) if f.name in columns else F.col(f.name) for f in df.schema.fields])


def null_counts(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``table_name``, ``column_name``, ``null_rows`` and ``passed`` for each of ``columns``, from one scan."""
    columns = df.columns if columns is None else columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return counts.select(F.lit(table).alias("table_name"), F.explode(cells).alias("cell")).select(
        "table_name", "cell.*", (F.col("cell.null_rows") == 0).alias("passed"))


def _sides(pair: str) -> list[tuple[str, str]]:
    return [tuple(side.split(".", 1)) for side in pair.split("->")]


def check_tables(spark: SparkSession, tables: dict[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Row counts of stored tables and keys of one that another lacks; a failed check is a row, not an error.

    ``tables`` maps names to Parquet paths; ``keys`` are pairs such as ``orders.customer->customers.id``. Each
    table gives a row with ``check_name`` ``rows``, passed if it has any, each pair a row ``keys``, passed if
    every distinct value on the left equals one on the right. ``found`` counts rows or missing values. NULL on the left
    is a value that equals nothing. Numbers compare by value if both columns are numbers, all else as text.

    Each table is scanned once, for all checks: its rows are counted by their key columns first, and only those
    counts are split into one row per column. A value then meets its counterpart by grouping, so a frequent
    one costs no more than a rare one.
    """
    data = {name: spark.read.parquet(path) for name, path in tables.items()}
    used = defaultdict(dict)  # of each table: pair and side to key column
    for pair in keys:
        for left, (table, column) in zip((True, False), _sides(pair)):
            used[table][pair, left] = column

    def value(pair: str, left: bool):
        types = [data[table].schema[column].dataType for table, column in _sides(pair)]
        column = F.col(_sides(pair)[0 if left else 1][1])
        return (column.cast("double") if all(isinstance(t, T.NumericType) for t in types) else column).cast("string")

    def marks(name: str, df: DataFrame) -> DataFrame:
        counted = df.groupBy(*dict.fromkeys(used[name].values())).agg(F.count(F.lit(1)).alias("row_count"))
        cells = [F.struct(F.lit("rows").alias("check_name"), F.lit(name).alias("subject"), F.lit(None).cast("string").alias("value"),
                          F.col("row_count").alias("n"), F.lit(False).alias("left"), F.lit(False).alias("right"))]
        for pair, left in used[name]:
            text = value(pair, left)
            cells.append(F.struct(F.lit("keys").alias("check_name"), F.lit(pair).alias("subject"), text.alias("value"), F.lit(0).cast("long").alias("n"),
                                  F.lit(left).alias("left"), (F.lit(not left) & text.isNotNull()).alias("right")))
        return counted.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")

    values = reduce(DataFrame.unionByName, [marks(name, df) for name, df in data.items()])
    values = values.groupBy("check_name", "subject", "value").agg(F.sum("n").alias("n"), F.max("left").alias("left"), F.max("right").alias("right"))
    missing = F.when(F.col("check_name") == "rows", F.col("n")).otherwise((F.col("left") & ~F.col("right")).cast("long"))
    found = values.groupBy("check_name", "subject").agg(F.sum(missing).alias("found"))
    checks = spark.createDataFrame([("rows", t) for t in tables] + [("keys", k) for k in keys], "check_name string, subject string")
    out = checks.join(found, ["check_name", "subject"], "left").withColumn("found", F.coalesce("found", F.lit(0)))
    return out.withColumn("passed", F.when(F.col("check_name") == "rows", F.col("found") > 0).otherwise(F.col("found") == 0))
