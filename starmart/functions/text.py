"""Text expressions for code book lines and coded fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Trim spaces and tabs at both ends (``trim`` alone leaves tabs)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def remove_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def first_word(c: Column | str) -> Column:
    """First run of non-blank characters."""
    return F.regexp_extract(_col(c), r"^[ \t]*([^ \t]+)", 1)


def quoted_text(c: Column | str) -> Column:
    """Text between the first apostrophe and the last one; NULL when there is no quoted part."""
    extracted = F.regexp_extract(_col(c), r"'(.*)'", 1)
    return F.when(_col(c).rlike("'.*'"), extracted)


def unquote_doubled(c: Column | str) -> Column:
    """Read a doubled apostrophe (SAS escaping) as one apostrophe."""
    return F.replace(_col(c), F.lit("''"), F.lit("'"))
