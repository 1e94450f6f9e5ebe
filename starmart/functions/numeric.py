"""Numeric expressions: safe integer casts, rounding and correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str, type_name: str = "int") -> Column:
    """Cast to an integer type, truncating toward zero; NULL for NaN, NULL and out-of-range values.

    ``try_cast`` keeps the job running under ANSI mode, where a plain cast of NaN would fail.
    """
    return _col(c).try_cast(type_name)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals with ties to even, on the binary value scaled by 10**places.

    This is how NumPy rounds, so results agree with tables built by pandas.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def whole_number_text(c: Column | str) -> Column:
    """Text of a number: whole values without decimals (``999``), others as Spark prints them."""
    x = _col(c)
    as_long = x.try_cast("bigint")
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        (~F.isnan(x)) & (as_long.isNotNull()) & (as_long.cast("double") == x),
        as_long.cast("string"),
    ).otherwise(x.cast("string"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate; NULL for fewer than two pairs or a constant side.

    Spark's ``corr`` yields NaN for a constant column; dividing the co-moment by the product of the
    spreads with ``try_divide`` yields NULL instead.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    sxx, syy, sxy = F.regr_sxx(yc, xc), F.regr_syy(yc, xc), F.regr_sxy(yc, xc)
    return F.try_divide(sxy, F.sqrt(sxx * syy))
