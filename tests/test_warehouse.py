"""Arrival cleaning and the referential gate on invented records with the edge cases spelled out."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import schemas
from starmart.plans.codebook import CodeBook
from starmart.plans.warehouse.model import (
    Warehouse, clean_fact, dim_demographics, dim_temperature, validity_flags,
)
from starmart.sources.tables import RawInputs
from tests.test_codebook import MINI, lines_df

ARR_COLS = schemas.column_names(schemas.ARRIVALS_DDL)


def arrival(**kw):
    """One made-up raw arrival record, valid against the miniature code book unless overridden."""
    base = dict(cicid=1.0, i94yr=2016.0, i94mon=4.0, i94cit=11.0, i94res=12.0, i94port="AL1",
                arrdate=20545.0, i94mode=1.0, i94addr="AA", depdate=None, i94bir=30.0, i94visa=1.0,
                count=1.0, dtadfile="20160401", biryear=1986.0, gender="F", admnum=1.0)
    base.update(kw)
    return tuple(base.get(c) for c in ARR_COLS)


@pytest.fixture()
def mini(spark, monkeypatch):
    from starmart.plans.codebook import parse

    monkeypatch.setattr(parse, "COUNTRY_BLOCK", "land")
    monkeypatch.setattr(parse, "PORT_BLOCK", "$gate")
    monkeypatch.setattr(parse, "MODE_BLOCK", "travel")
    monkeypatch.setattr(parse, "STATE_BLOCK", "area")
    monkeypatch.setattr(parse, "VISA_COMMENT", "PURPOSE")
    return CodeBook(lines_df(spark, MINI))


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.ARRIVALS_DDL)


def test_dates_decode_from_sas_days(spark, mini):
    rows = [arrival(cicid=1.0, arrdate=20545.0), arrival(cicid=2.0, arrdate=0.0),
            arrival(cicid=3.0, arrdate=-1.0), arrival(cicid=4.0, arrdate=20513.0),
            arrival(cicid=5.0, arrdate=None)]
    got = {r["cicid"]: (r["arrival_date"], r["arrival_year"]) for r in clean_fact(frame(spark, rows), mini).collect()}
    assert got == {1: (dt.date(2016, 4, 1), 2016), 2: (dt.date(1960, 1, 1), 1960),
                   3: (dt.date(1959, 12, 31), 1959), 4: (dt.date(2016, 2, 29), 2016), 5: (None, None)}


def test_cleaning_keeps_repeats_and_mode_9_and_drops_unknown_or_null_codes(spark, mini):
    rows = [arrival(cicid=1.0), arrival(cicid=1.0), arrival(cicid=2.0, i94mode=9.0),
            arrival(cicid=3.0, i94cit=None), arrival(cicid=4.0, i94res=999.0),
            arrival(cicid=5.0, i94port="NOC"), arrival(cicid=6.0, i94visa=7.0),
            arrival(cicid=7.0, i94mode=None), arrival(cicid=8.0, i94addr="ZZ")]
    ids = sorted(r["cicid"] for r in clean_fact(frame(spark, rows), mini).collect())
    assert ids == [1, 1, 2, 8]


def test_rejects_name_first_failed_check_and_complete_the_input(spark, mini):
    rows = [arrival(cicid=1.0), arrival(cicid=3.0, i94cit=None, i94res=None),
            arrival(cicid=4.0, i94res=999.0, i94port="NOC"), arrival(cicid=5.0, i94port=None),
            arrival(cicid=6.0, i94visa=7.0), arrival(cicid=7.0, i94mode=None)]
    df = frame(spark, rows)
    flagged = {r["cicid"]: r["reject_reason"] for r in validity_flags(df, mini).collect()}
    assert flagged == {1.0: None, 3.0: "citizenship", 4.0: "residence", 5.0: "port", 6.0: "visa",
                       7.0: "mode"}
    clean = clean_fact(df, mini).count()
    assert clean + sum(v is not None for v in flagged.values()) == df.count()


def demographics_rows():
    cols = ["city", "state", "median_age", "male_population", "female_population", "total_population",
            "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count"]
    city = ["Alder", "Alpha", "33.8", "100", "110", "210", None, "20", "2.5", "AA"]
    rows = [city + ["Asian", "10"], city + ["Asian", "5"], city + ["White", "7"],
            ["Birch", "Alpha", "x", "1", "1", "2", "1", "1", "1.0", "AA", "White", "3"],
            ["Cedar", "Other", "40", "1", "1", "2", "1", "1", "1.0", "ZZ", "White", "3"]]
    return cols, rows


def test_demographics_pivot_sums_and_fills_zero(spark, mini):
    cols, rows = demographics_rows()
    df = spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols))
    got = {r["city"]: r.asDict() for r in dim_demographics(df, mini.state, mini.bound).collect()}
    assert set(got) == {"Alder", "Birch"}
    assert got["Alder"]["asian"] == 15 and got["Alder"]["white"] == 7 and got["Alder"]["hispanic_or_latino"] == 0
    assert got["Alder"]["number_of_veterans"] is None and got["Alder"]["median_age"] == 33.8
    assert got["Birch"]["median_age"] is None


def test_unknown_race_stops_the_job(spark, mini):
    cols, rows = demographics_rows()
    rows.append(rows[0][:10] + ["Martian", "1"])
    df = spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols))
    with pytest.raises(Exception, match="unknown race"):
        dim_demographics(df, mini.state, mini.bound).collect()


def temperature_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.TEMPERATURE_DDL)


def test_temperature_means_pool_cities_and_round_half_even(spark, mini):
    rows = [("1850-04-01", 10.0, 0.1, "Alder", "X", "1N", "1E"),
            ("1851/04/01", 11.0, 0.1, "ALDER", "Y", "1N", "1E"),
            ("1852-04-01", None, None, "Alder", "X", "1N", "1E"),
            ("1853-04-01", float("nan"), None, "Alder", "X", "1N", "1E"),
            ("1850-05-01", 0.125, 0.1, "Okeel", "X", "1N", "1E"),
            ("1850-06-01", 5.0, 0.1, "Nowhere", "X", "1N", "1E")]
    got = sorted(tuple(r) for r in dim_temperature(temperature_frame(spark, rows), mini.port, mini.bound).collect())
    assert got == [("007", 5, 0.12), ("AL1", 4, 10.5), ("AL2", 4, 10.5)]


def test_temperature_date_in_other_layout_is_an_error(spark, mini):
    rows = [("04/01/1850", 10.0, 0.1, "Alder", "X", "1N", "1E")]
    with pytest.raises(Exception, match="unparseable"):
        dim_temperature(temperature_frame(spark, rows), mini.port, mini.bound).collect()


def test_gate_needs_every_dimension_and_never_multiplies_rows(spark, mini):
    arrivals = frame(spark, [arrival(cicid=1.0), arrival(cicid=1.0), arrival(cicid=2.0, i94addr="ZZ"),
                             arrival(cicid=3.0, arrdate=None), arrival(cicid=4.0, arrdate=20575.0),
                             arrival(cicid=5.0, i94port="AL2")])
    cols, demo = demographics_rows()
    demographics = spark.createDataFrame(demo, ",".join(f"{c} string" for c in cols))
    airports = spark.createDataFrame(
        [tuple(f"A{i}" if c == "ident" else ("AL1" if c == "iata_code" else "x")
               for c in schemas.column_names(schemas.AIRPORTS_DDL)) for i in range(2)],
        schemas.AIRPORTS_DDL)
    temps = temperature_frame(spark, [("1850-04-01", 10.0, 0.1, "Alder", "X", "1N", "1E")])
    inputs = RawInputs(arrivals=arrivals, codebook_lines=mini.lines, demographics=demographics,
                       airports=airports, temperature_readings=temps)
    ids = sorted(r["cicid"] for r in Warehouse(inputs).fact.collect())
    # 1 twice (state AA has three city rows, airport code AL1 two airfields: still kept once each);
    # 2 has an unknown state, 3 no arrival month, 4 a month without temperature, 5 no airfield.
    assert ids == [1, 1]


def test_gate_plan_filters_arrivals_without_shuffling_them(spark, tables_dir):
    from starmart.sources.tables import read_inputs

    plan = Warehouse(read_inputs(spark, tables_dir)).fact._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan
