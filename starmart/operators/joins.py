"""Key-set joins: semi joins for gating, anti joins for orphans, match flags for quarantine.

Every join here is against a *key set*: the distinct key values of a dimension. The caller states
an upper bound on the number of distinct keys (for code book dimensions, the number of code book
lines; for port and month keys, twelve times that). When the bound is under ``BROADCAST_ROW_LIMIT`` the key set is
broadcast, so the large side is filtered map-side without a shuffle, whatever its skew. Without a
bound, or above the limit, the join is left to Spark's planner (sort-merge with adaptive skew
handling), which scales but shuffles the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest key set broadcast on the strength of a stated bound: a few MB of keys at most.
BROADCAST_ROW_LIMIT = 1_000_000


def keys_of(dim: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL key tuples of ``dim``, renamed to ``names``."""
    names = list(names or columns)
    cols = [F.col(c).alias(n) for c, n in zip(columns, names)]
    cond = None
    for n in names:
        cond = F.col(n).isNotNull() if cond is None else cond & F.col(n).isNotNull()
    return dim.select(*cols).where(cond).distinct()


def bounded_broadcast(df: DataFrame, bound: int | None) -> DataFrame:
    """``df`` marked for broadcast when its stated row bound is known and under the limit;
    otherwise unchanged, leaving the join strategy to Spark's planner."""
    if bound is not None and bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df



def _condition(left_cols: Sequence[str], right_cols: Sequence[str], alias: str) -> Column:
    cond = None
    for lc, rc in zip(left_cols, right_cols):
        term = F.col(lc) == F.col(f"{alias}.{rc}")
        cond = term if cond is None else cond & term
    return cond


def _key_side(dim: DataFrame, right_cols: Sequence[str], key_names: list[str],
              bound: int | None, rows_bounded: bool) -> DataFrame:
    """Key set for an existence join, broadcast when its size is bounded under the limit.

    ``bound`` bounds the number of distinct keys. When ``rows_bounded`` says the dimension's rows
    themselves are within it (one row per code book line, or one per key), repeated keys are kept:
    an existence join does not multiply rows, and skipping the distinct saves a shuffle. Otherwise
    the keys are made distinct first, so the broadcast holds at most ``bound`` rows.
    """
    if bound is not None and bound <= BROADCAST_ROW_LIMIT:
        if rows_bounded:
            cond = None
            for c, n in zip(right_cols, key_names):
                cond = F.col(n).isNotNull() if cond is None else cond & F.col(n).isNotNull()
            keys = dim.select(*[F.col(c).alias(n) for c, n in zip(right_cols, key_names)]).where(cond)
        else:
            keys = keys_of(dim, right_cols, key_names)
        return F.broadcast(keys)
    return keys_of(dim, right_cols, key_names)


def semi_join(df: DataFrame, dim: DataFrame, left_cols: Sequence[str],
              right_cols: Sequence[str] | None = None, bound: int | None = None,
              rows_bounded: bool = False) -> DataFrame:
    """Rows of ``df`` whose key equals a key of ``dim``; never multiplies rows, NULL keys drop."""
    right_cols = list(right_cols or left_cols)
    alias = "_k"
    key_names = [f"_k{i}" for i in range(len(right_cols))]
    keys = _key_side(dim, right_cols, key_names, bound, rows_bounded).alias(alias)
    return df.join(keys, _condition(left_cols, key_names, alias), "left_semi")


def anti_join(df: DataFrame, dim: DataFrame, left_cols: Sequence[str],
              right_cols: Sequence[str] | None = None, bound: int | None = None,
              rows_bounded: bool = False) -> DataFrame:
    """Rows of ``df`` whose key matches no key of ``dim``; a NULL in the key never matches."""
    right_cols = list(right_cols or left_cols)
    alias = "_k"
    key_names = [f"_k{i}" for i in range(len(right_cols))]
    keys = _key_side(dim, right_cols, key_names, bound, rows_bounded).alias(alias)
    return df.join(keys, _condition(left_cols, key_names, alias), "left_anti")


def with_match_flag(df: DataFrame, dim: DataFrame, left_cols: Sequence[str],
                    right_cols: Sequence[str], flag: str, bound: int | None = None) -> DataFrame:
    """Add boolean ``flag``: true when the row's key is a key of ``dim``, false otherwise (NULL too).

    A left join against the distinct key set adds one column and keeps every row exactly once.
    """
    key_names = [f"_{flag}_k{i}" for i in range(len(right_cols))]
    keys = keys_of(dim, right_cols, key_names).withColumn(f"_{flag}_hit", F.lit(True))
    keys = bounded_broadcast(keys, bound)
    cond = None
    for lc, kn in zip(left_cols, key_names):
        term = F.col(lc) == F.col(kn)
        cond = term if cond is None else cond & term
    joined = df.join(keys, cond, "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))).drop(
        *key_names, f"_{flag}_hit")
