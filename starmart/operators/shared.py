"""Rows told apart by their keys before anything wide is shuffled.

Most records are the only one with their key, so a job that compares the rows of each key has little to do,
but grouping whole rows sorts and shuffles all of them. Here only hashes of the keys are grouped. The keys in
question are then marked in a bit table of bounded size, which every task can hold, and rows whose bit is not
set need no grouping or join. A set bit may stem from another key, so the rows with one still go through
the exact grouping or join: the split saves work and never decides a result. Both parts read their input again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the table: at most half a million rows of 64 bits each.
BITS = 1 << 25


def _split(df: DataFrame, columns: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose key surely has none of the ``hashes``, and all others."""
    bits = (hashes.select(F.col("hash").bitwiseAND(BITS - 1).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("_bits")))
    place = F.xxhash64(*columns).bitwiseAND(BITS - 1)
    marked = (df.withColumns({"_word": F.shiftright(place, 6), "_bit": place.bitwiseAND(63).cast("int")})
              .join(F.broadcast(bits), "_word", "left"))
    is_set = F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False))
    return tuple(marked.where(part).select(*df.columns) for part in (~is_set, is_set))


def split_by_repeats(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that surely are the only one with their values in ``columns``, and all others."""
    counts = df.groupBy(F.xxhash64(*columns).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    return _split(df, columns, counts.where("n > 1"))


def split_by_keys(df: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``column`` surely has none of the values it has in ``keys``, and all others.

    The column must have the same type in both.
    """
    return _split(df, [column], keys.select(F.xxhash64(column).alias("hash")))
