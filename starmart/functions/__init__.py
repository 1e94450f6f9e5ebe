"""Column expressions shared by the jobs; all built from Spark's own functions (no Python UDFs)."""

from starmart.functions.dates import (  # re-exported for callers
    date_parts, iso_weekday, parse_date, parse_date_strict, sas_date,
)
from starmart.functions.numeric import pearson, round_half_even, to_int, whole_number_text
from starmart.functions.text import (
    first_word, remove_chars, trim_blanks, quoted_text, unquote_doubled,
)

__all__ = [
    "date_parts", "iso_weekday", "parse_date", "parse_date_strict", "sas_date",
    "pearson", "round_half_even", "to_int", "whole_number_text",
    "first_word", "remove_chars", "trim_blanks", "quoted_text", "unquote_doubled",
]
