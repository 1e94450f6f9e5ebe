"""Code book parsing on an invented miniature with the awkward shapes of a real SAS format file."""

from __future__ import annotations

from starmart.plans.codebook import (
    CodeBook, block_entries, dim_country, dim_mode, dim_port, dim_state, dim_visa, field_dictionary,
)
from starmart.plans.codebook import parse
from starmart.sources.text import read_text_lines

# An invented code book: value blocks with quoted and unquoted codes, tabs around '=', placeholders,
# an escaped apostrophe, closing ';' on an entry line and on its own line, and comments.
MINI = """proc format library=demo ;
/* ORIGIN & HOME - Country codes */
  value land
   11 =  'NORLAND by air, and unknown'
   12 =  'SUDIA, REP. OF '
    0 =  'INVALID: NOWHERE'
   13 =  'Collapsed Oldland'
   14 =  'No Country Code (14)' ;
  value $gate
   'AL1' = 'ALDER, AA     '
\t'AL2'\t=\t'ALDER, BB (X)'
   '007' = 'O''KEEL, EAST, AA'
   'NOC' = 'BIRCH AA'
   'OLD' = 'Collapsed into AL1, AA'
   'ZQ ' = 'No PORT Code (ZQ)'
;
value travel
   1 = 'Rail'
   9 = 'Unstated' ;
value area
\t'AA'='ALPHA'
   '99'='Elsewhere' ;
/* PURPOSE - Two groups:
   1 = Work
   2 = Leisure
*/
/* NOTE - Free text - optional */
run ;
"""


def lines_df(spark, text=MINI):
    rows = [(i + 1, line) for i, line in enumerate(text.split("\n")[:-1])]
    return spark.createDataFrame(rows, "line_no int, line string")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_country_block_skips_placeholders_and_keeps_first_word_of_first_label(spark, monkeypatch):
    monkeypatch.setattr(parse, "COUNTRY_BLOCK", "land")
    assert rows(dim_country(lines_df(spark)), "country_code", "country_name") == [
        (11, "NORLAND"), (12, "SUDIA, REP. OF")]


def test_port_block_keeps_city_before_comma(spark, monkeypatch):
    monkeypatch.setattr(parse, "PORT_BLOCK", "$gate")
    assert rows(dim_port(lines_df(spark)), "port_code", "port_city") == [
        ("007", "OKEEL"), ("AL1", "ALDER"), ("AL2", "ALDER")]


def test_mode_state_and_visa_blocks(spark, monkeypatch):
    monkeypatch.setattr(parse, "MODE_BLOCK", "travel")
    monkeypatch.setattr(parse, "STATE_BLOCK", "area")
    monkeypatch.setattr(parse, "VISA_COMMENT", "PURPOSE")
    lines = lines_df(spark)
    assert rows(dim_mode(lines), "mode_id", "mode_name") == [(1, "Rail"), (9, "Unstated")]
    assert rows(dim_state(lines), "state_code", "state_name") == [("99", "Elsewhere"), ("AA", "ALPHA")]
    assert rows(dim_visa(lines), "visa_id", "visa_type") == [(1, "Work"), (2, "Leisure")]


def test_field_dictionary_takes_one_line_comments(spark):
    assert rows(field_dictionary(lines_df(spark)), "field", "description") == [
        ("NOTE", "Free text - optional"), ("ORIGIN & HOME", "Country codes")]


def test_block_entries_are_generic(spark):
    got = rows(block_entries(lines_df(spark)), "block", "code", "label")
    assert ("$gate", "007", "O'KEEL, EAST, AA") in got
    assert ("$gate", "ZQ", "No PORT Code (ZQ)") in got
    assert ("land", "14", "No Country Code (14)") in got
    assert ("area", "AA", "ALPHA") in got
    assert len(got) == 5 + 6 + 2 + 2


def test_codebook_bound_counts_lines(spark):
    assert CodeBook(lines_df(spark)).bound == len(MINI.split("\n")) - 1


def test_text_lines_number_each_file_and_drop_carriage_returns(spark, scratch):
    with open(f"{scratch}/a.sas", "w", newline="") as f:
        f.write("first\r\n\r\nthird\r\n")
    with open(f"{scratch}/b.sas", "w", newline="") as f:
        f.write("only line")
    got = read_text_lines(spark, [f"{scratch}/a.sas", f"{scratch}/b.sas"])
    by_file = sorted((r["file"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in got.collect())
    assert by_file == [("a.sas", 1, "first"), ("a.sas", 2, ""), ("a.sas", 3, "third"),
                       ("b.sas", 1, "only line")]


def test_real_codebook_dimensions(spark, tables_dir):
    from starmart.sources.tables import read_input

    cb = CodeBook(read_input(spark, tables_dir, "codebook_lines"))
    states = {r["state_code"]: r["state_name"] for r in cb.state.collect()}
    assert states["99"] == "All Other Codes"
    assert cb.mode.count() == 4 and cb.visa.count() == 3
    assert cb.port.select("port_code").distinct().count() == cb.port.count()
