"""Parse a SAS format code book into lookup dimensions.

The code book arrives as numbered lines (``line_no``, ``line``, optionally ``file`` when several
files are read together). A *block* is a run of lines that starts at an opening line (``value NAME``
or a comment such as ``/* I94VISA``) and ends at the first closing line from there on (a ``;`` or a
``*/``). Blocks are found by name, not by line position, with window functions over each file's
lines in order: the last opening line at or before a line names its block, and the line is inside
the block while no closing line has appeared since that opening. Entries are then picked out of
their block with anchored patterns.

A code book is a small text file whose size does not grow with the arrival data. Every dimension
built here has at most as many rows as the code book has lines; :class:`CodeBook` records that bound
so joins against these dimensions can broadcast them safely.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import first_word, quoted_text, remove_chars, trim_blanks, unquote_doubled

# Names of the value blocks and of the visa comment in the arrival code book.
COUNTRY_BLOCK = "cntyfmt"
PORT_BLOCK = "$portfmt"
MODE_BLOCK = "modefmt"
STATE_BLOCK = "addrfmt"
VISA_COMMENT = "I94VISA"

# Labels of country entries that are placeholders rather than countries (case-sensitive substrings).
COUNTRY_PLACEHOLDERS = ("INVALID", "Collapsed", "No Country Code")
# Port cities that are placeholders rather than cities (case-sensitive substrings).
PORT_PLACEHOLDERS = ("No PORT Code", "Collapsed")

_VALUE_OPEN = r"^[ \t]*value[ \t]+([^ \t]+)"
_ENTRY = r"^[ \t]*([^=]*?)[ \t]*=[ \t]*(.*)$"
_COMMENT_OPEN = r"^/\*[ \t]*([A-Za-z0-9_]+)"


def _with_file(lines: DataFrame) -> DataFrame:
    return lines if "file" in lines.columns else lines.withColumn("file", F.lit(""))


def tag_lines(lines: DataFrame) -> DataFrame:
    """Mark every line with what the block rules need, in one ordered pass per file.

    Adds: the name and line of the last ``value NAME`` line at or before it (``_v_name``,
    ``_v_open``); the name and line of the last comment opening (``/* WORD``) at or before it
    (``_c_name``, ``_c_open``); and, strictly before it, the last line holding a ``;``
    (``_semi``), ending in ``;`` (``_semi_end``), holding a ``;`` outside quotes (``_semi_bare``)
    and holding ``*/`` (``_c_close``). All window expressions share one partitioning and order,
    so Spark computes them in a single window operator over one shuffle, and every dimension built
    from the same lines reuses that shuffle.
    """
    # Shuffle the raw lines by file once, before any derived column: every dimension built from
    # these lines then asks for the very same exchange, which Spark computes once and reuses.
    lines = _with_file(lines).select("file", "line_no", "line").repartition("file")
    line = F.col("line")
    value_name = F.regexp_extract(line, _VALUE_OPEN, 1)
    comment_name = F.regexp_extract(line, _COMMENT_OPEN, 1)
    stripped = F.regexp_replace(line, r"[ \t]+$", "")
    bare = F.regexp_replace(line, r"'[^']*'", "")
    order = Window.partitionBy("file").orderBy("line_no")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)

    def last_at(cond, value, frame):
        return F.last(F.when(cond, value), ignorenulls=True).over(frame)

    no = F.col("line_no")
    return lines.select(
        "*",
        last_at(value_name != "", value_name, upto).alias("_v_name"),
        last_at(value_name != "", no, upto).alias("_v_open"),
        last_at(comment_name != "", comment_name, upto).alias("_c_name"),
        last_at(comment_name != "", no, upto).alias("_c_open"),
        last_at(line.contains(";"), no, before).alias("_semi"),
        last_at(stripped.endswith(F.lit(";")), no, before).alias("_semi_end"),
        last_at(bare.contains(";"), no, before).alias("_semi_bare"),
        last_at(line.contains("*/"), no, before).alias("_c_close"),
    )


def _inside(open_col: str, close_col: str, later_only: bool = False) -> Column:
    """True while no closing line has appeared since the opening line. The opening line's own
    close counts unless ``later_only`` (a block closed by the first *later* line)."""
    close, opened = F.col(close_col), F.col(open_col)
    ended = close >= opened + 1 if later_only else close >= opened
    return opened.isNotNull() & (close.isNull() | ~ended)


def _value_block(tagged: DataFrame, name: str, close_col: str, later_only: bool = False) -> DataFrame:
    """Lines of value block ``name`` that look like ``CODE = LABEL``, with raw ``code``/``rhs``."""
    inside = (F.col("_v_name") == F.lit(name)) & _inside("_v_open", close_col, later_only)
    return (tagged.where(inside & F.col("line").rlike(_ENTRY))
            .select("file", "line_no",
                    F.regexp_extract("line", _ENTRY, 1).alias("code"),
                    F.regexp_extract("line", _ENTRY, 2).alias("rhs")))


def _tagged(lines: DataFrame) -> DataFrame:
    return lines if "_v_name" in lines.columns else tag_lines(lines)


def _not_any(col: Column, needles: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for n in needles:
        cond = cond & ~col.contains(n)
    return cond


def dim_country(lines: DataFrame) -> DataFrame:
    """Countries: ``country_code`` int and ``country_name``, placeholders left out.

    The name is the quoted label without apostrophes, trimmed. The block's first entry carries a
    description rather than a name, so it keeps only the first word of its label.
    """
    entries = _value_block(_tagged(lines), COUNTRY_BLOCK, "_semi")
    label = trim_blanks(remove_chars(F.coalesce(quoted_text("rhs"), F.col("rhs")), "'"))
    first = Window.partitionBy("file").orderBy("line_no")
    named = entries.select(
        "line_no", label.alias("label"),
        trim_blanks("code").try_cast("int").alias("country_code"),
        (F.row_number().over(first) == 1).alias("_first"))
    return (named.where(_not_any(F.col("label"), COUNTRY_PLACEHOLDERS))
            .select("country_code",
                    F.when(F.col("_first"), first_word("label")).otherwise(F.col("label"))
                    .alias("country_name")))


def dim_port(lines: DataFrame) -> DataFrame:
    """Ports: ``port_code`` and ``port_city`` (label text before its first comma).

    Entries whose city is a placeholder or whose label has no comma are left out. Apostrophes are
    removed (``O''KEEL`` reads ``OKEEL``) and case is kept as written.
    """
    entries = _value_block(_tagged(lines), PORT_BLOCK, "_semi_end", later_only=True)
    label = trim_blanks(remove_chars(F.coalesce(quoted_text("rhs"), F.col("rhs")), "'"))
    ports = entries.select(
        trim_blanks(remove_chars("code", "'")).alias("port_code"),
        label.alias("label"))
    city = trim_blanks(F.substring_index("label", ",", 1))
    return (ports.where(F.col("label").contains(","))
            .select("port_code", city.alias("port_city"))
            .where(_not_any(F.col("port_city"), PORT_PLACEHOLDERS)))


def dim_mode(lines: DataFrame) -> DataFrame:
    """Travel modes: ``mode_id`` int and ``mode_name``."""
    entries = _value_block(_tagged(lines), MODE_BLOCK, "_semi")
    return entries.select(
        trim_blanks("code").try_cast("int").alias("mode_id"),
        trim_blanks(remove_chars(F.coalesce(quoted_text("rhs"), F.col("rhs")), "';")).alias("mode_name"))


def dim_state(lines: DataFrame) -> DataFrame:
    """States of stay: ``state_code`` and ``state_name``, including the catch-all code ``99``."""
    entries = _value_block(_tagged(lines), STATE_BLOCK, "_semi")
    return entries.select(
        trim_blanks(remove_chars("code", "'\t")).alias("state_code"),
        trim_blanks(remove_chars(F.coalesce(quoted_text("rhs"), F.col("rhs")), "';")).alias("state_name"))


def dim_visa(lines: DataFrame) -> DataFrame:
    """Visa groups listed as ``N = NAME`` lines inside the ``/* I94VISA`` comment."""
    tagged = _tagged(lines)
    inside = (F.col("_c_name") == F.lit(VISA_COMMENT)) & _inside("_c_open", "_c_close")
    pattern = r"^[ \t]*([0-9]+)[ \t]*=[ \t]*(.*)$"
    return (tagged.where(inside & F.col("line").rlike(pattern))
            .select(F.regexp_extract("line", pattern, 1).try_cast("int").alias("visa_id"),
                    trim_blanks(remove_chars(F.regexp_extract("line", pattern, 2), "'"))
                    .alias("visa_type")))


def field_dictionary(lines: DataFrame) -> DataFrame:
    """Field notes of one-line comments ``/* FIELD - description */`` as ``line_no``, ``field``,
    ``description``.

    The field is the shortest leading text before a spaced hyphen, so ``I94CIT & I94RES - Country
    codes - all`` names the field ``I94CIT & I94RES``. Lines of multi-line comments give no row.
    """
    pattern = r"/\*[ \t]+(.+?)[ \t]+-[ \t]+(.*?)[ \t]+\*/$"
    return (lines.where(F.col("line").contains("/*") & F.col("line").endswith("*/")
                        & F.col("line").rlike(pattern))
            .select("line_no",
                    F.regexp_extract("line", pattern, 1).alias("field"),
                    trim_blanks(F.regexp_extract("line", pattern, 2)).alias("description")))


# A line prefix made of text outside quotes and whole quoted strings, up to the first '=' outside
# quotes; the second group is everything after that '='.
_UNQUOTED_EQ = r"^((?:[^'=]|'[^']*')*)=(.*)$"
_FIRST_QUOTED = r"^[^']*'((?:[^']|'')*)'"


def block_entries(lines: DataFrame) -> DataFrame:
    """Every entry of every value block: ``block``, ``line_no``, ``code``, ``label``.

    A block opens at a line whose first word is ``value`` and is named by the next word as written;
    it closes at the first line from there on with a ``;`` outside quotes. An entry is a block line
    with an ``=`` outside quotes: the code is the text left of it, unquoted and trimmed; the label is
    the first quoted text right of it, with doubled apostrophes read as one and trailing spaces
    dropped. Placeholder labels are kept.
    """
    outside_quotes = F.regexp_replace("line", r"'[^']*'", "")
    tagged = _tagged(lines)
    is_comment = F.col("line").rlike(r"^[ \t]*/\*")
    entries = (tagged.where(_inside("_v_open", "_semi_bare") & outside_quotes.contains("=")
                            & ~is_comment & F.col("line").rlike(_UNQUOTED_EQ))
               .withColumn("block", F.col("_v_name")))
    code = trim_blanks(remove_chars(F.regexp_extract("line", _UNQUOTED_EQ, 1), "'"))
    rhs = F.regexp_extract("line", _UNQUOTED_EQ, 2)
    label = F.when(rhs.rlike(_FIRST_QUOTED),
                   F.rtrim(unquote_doubled(F.regexp_extract(rhs, _FIRST_QUOTED, 1))))
    return entries.select("block", "line_no", code.alias("code"), label.alias("label"))


@dataclass
class CodeBook:
    """Numbered code book lines and the dimensions parsed from them.

    ``bound`` is the number of lines: an upper bound on the rows of every code book dimension, which
    makes them safe to broadcast. It is counted once, on demand (a footer-only count for Parquet).
    """

    lines: DataFrame

    @cached_property
    def bound(self) -> int:
        return self.lines.count()

    @cached_property
    def tagged(self) -> DataFrame:
        """The lines with block marks; shared by every dimension below."""
        return tag_lines(self.lines)

    @cached_property
    def country(self) -> DataFrame:
        return dim_country(self.tagged)

    @cached_property
    def port(self) -> DataFrame:
        return dim_port(self.tagged)

    @cached_property
    def mode(self) -> DataFrame:
        return dim_mode(self.tagged)

    @cached_property
    def state(self) -> DataFrame:
        return dim_state(self.tagged)

    @cached_property
    def visa(self) -> DataFrame:
        return dim_visa(self.tagged)
