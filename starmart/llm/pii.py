"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust.

Regular expressions propose spans of each kind. Values must pass their kind's check: ranges for IP
addresses, digit counts for phone numbers, the Luhn sum for payment cards, the remainder by 97 for bank
accounts (IBAN). A span starts with its kind's score, gains when a word that goes with the kind stands
shortly before it, and counts from a score of one half. So a bare local number needs such a word, while a
checked card number does not. All of it is Spark SQL.

Patterns are written so that every character is tried from few places: a repetition never gives back what
it took unless it has to, and a run of digits or letters is entered at its beginning only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAR = 40  # characters before a span in which context words count
ACCEPT = 0.5

_LOCAL = "A-Za-z0-9._%+-"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """``check`` is SQL over ``v``, the span's text; ``context`` are words that raise ``score`` by 0.4."""

    name: str
    pattern: str
    check: str
    score: float
    context: str


_DIGITS = "regexp_replace(v, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (s, i) -> s +
  case when i % 2 = 1 then int(substring({_DIGITS}, -i, 1))
       else int(substring('0246813579', int(substring({_DIGITS}, -i, 1)) + 1, 1)) end) % 10 = 0"""
_REARRANGED = "concat(substring(replace(v, ' ', ''), 5), substring(v, 1, 4))"
_MOD_97 = f"""aggregate(sequence(1, length({_REARRANGED})), 0, (s, i) ->
  case when substring({_REARRANGED}, i, 1) < 'A' then (s * 10 + int(substring({_REARRANGED}, i, 1))) % 97
       else (s * 100 + ascii(substring({_REARRANGED}, i, 1)) - 55) % 97 end) = 1"""

BASE = (
    Kind("email", rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", rf"v rlike '^{_PART}([.]{_PART}){{3}}$'", 0.6, "ip|host|server|address"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", _LUHN, 0.7, "card|visa|master|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) between 9 and 15", 0.7, "phone|tel|call|mobile|fax"),
)
ADDED = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         _MOD_97, 0.7, "iban|account|bank"),
    Kind("number", r"(?<![A-Za-z0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{2,3}[ .-][0-9]{4}(?![A-Za-z0-9.-])", "true", 0.2,
         "phone|tel|call|mobile|fax|ssn|social security"),
)

_SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _spans(kind: Kind) -> str:
    """SQL for the accepted spans of one kind in ``text``. Matches and the gaps between them give positions."""
    pattern = kind.pattern.replace("\\", "\\\\")
    return f"""
    case when text rlike '{pattern}' then filter(transform(filter(
      aggregate(zip_with(split(text, '{pattern}', -1), regexp_extract_all(text, '{pattern}', 0), (gap, v) -> named_struct('gap', gap, 'v', v)),
        named_struct('at', 0, 'found', cast(array() as array<struct<v:string,start:int>>)),
        (s, m) -> named_struct('at', s.at + length(m.gap) + coalesce(length(m.v), 0), 'found', case when m.v is null then s.found
          else concat(s.found, array(named_struct('v', m.v, 'start', s.at + length(m.gap)))) end),
        s -> s.found),
      m -> exists(array(m.v), v -> {kind.check})),
      m -> named_struct('kind', '{kind.name}', 'start', m.start, 'end', m.start + length(m.v), 'score', {kind.score}D +
        if(lower(substring(text, greatest(m.start - {NEAR}, 0) + 1, least(m.start, {NEAR}))) rlike '(^|[^a-z])({kind.context})', 0.4D, 0D))),
      m -> m.score >= {ACCEPT}D)
    else cast(array() as array<{_SPAN}>) end"""


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` of each row of ``docs``.

    ``spans`` is an array of ``kind``, ``start``, ``end`` and ``score``. Positions count characters from 0;
    ``end`` is exclusive. The kinds email, ip, card and phone come first, each in order of position, and may
    overlap each other. Of the added kinds (iban, number) only spans that touch none of those are listed.
    A null text counts as empty and has none. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return _with_spans(rows).select("doc_id", "text", "spans")


def _with_spans(rows: DataFrame) -> DataFrame:
    rows = rows.withColumns({"base": F.concat(*(F.expr(_spans(k)) for k in BASE)), "added": F.concat(*(F.expr(_spans(k)) for k in ADDED))})
    return rows.withColumn("spans", F.expr(
        "concat(base, filter(added, a -> not exists(base, b -> a.start < b.end and b.start < a.end)))"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] < done["at"], done["out"]).otherwise(
            F.concat(done["out"], before, F.lit("["), span["kind"], F.lit("]"))).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("far"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts replaced by ``[email]``, ``[phone]`` and so on.

    Columns and rows stay as they are; null texts stay null.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("others") if others else F.lit(None).alias("others"), F.col(text_col).alias("text"))
    rows = _with_spans(rows)
    masked = F.when(F.col("text").isNotNull(), mask(F.col("text"), F.col("spans")))
    return rows.select(*((masked.alias(c) if c == text_col else F.col("others")[c].alias(c)) for c in docs.columns))
