"""Date expressions: SAS day counts, multi-format date text and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS stores dates as whole days counted from this day.
SAS_EPOCH = "1960-01-01"

# Date text layouts accepted for temperature readings.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_date(days: Column | str) -> Column:
    """Date of a SAS day count (days after 1960-01-01).

    The count is a double in the raw files; it is truncated to a whole number first because
    ``date_add`` takes integers. NULL, NaN and counts out of the integer range give NULL; negative
    counts give dates before 1960.
    """
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), _col(days).try_cast("int"))


def parse_date(text: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Date from text in any of ``formats``; NULL when none fits."""
    c = _col(text)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def parse_date_strict(text: Column | str, formats: tuple[str, ...] = DATE_FORMATS,
                      what: str = "date") -> Column:
    """As :func:`parse_date`, but non-NULL text that fits no format stops the job with an error."""
    c = _col(text)
    parsed = parse_date(c, formats)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), c)).cast("date"),
    ).otherwise(parsed)


def date_parts(date: Column | str, prefix: str) -> list[Column]:
    """Year, month and day of ``date`` as int columns ``{prefix}_year`` and so on; NULL with it."""
    d = _col(date)
    return [F.year(d).alias(f"{prefix}_year"), F.month(d).alias(f"{prefix}_month"),
            F.dayofmonth(d).alias(f"{prefix}_day")]


def iso_weekday(date: Column | str) -> Column:
    """ISO day of the week: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(date)) + 1).cast("int")
