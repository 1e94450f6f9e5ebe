"""The daily refresh: any split into runs, repeated or stopped, gives the same fact and leaves other days alone."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from starmart.plans.analytics.reports import visitors_present_by_state_day
from starmart.plans.records.arrivals import arrival_record_history, latest_versions
from starmart.plans.warehouse import build as B
from starmart.plans.warehouse import refresh
from starmart.plans.warehouse.model import Warehouse, clean_fact, gate_fact
from starmart.plans.warehouse.refresh import RefreshedFact, filing_date, filing_periods, refresh_in_periods
from starmart.sources.tables import read_inputs
from tests.support import compare
from tests.test_warehouse import frame


@pytest.fixture(scope="module")
def stored(spark, tables_dir, tmp_path_factory):
    """Dimensions written once, and the records of the sample tables that pass all rules."""
    wh = Warehouse(read_inputs(spark, tables_dir))
    dims = B.write_dimensions(wh, str(tmp_path_factory.mktemp("dims")))
    good = wh.inputs.arrivals.join(wh.fact.select(F.col("cicid").cast("double").alias("cicid")), "cicid", "left_semi")
    one = good.where("depdate > arrdate and dtadfile is not null").orderBy("cicid").first().asDict()
    return wh, dims, one


def direct(wh, dims, records):
    return gate_fact(clean_fact(latest_versions(records), wh.codebook), dims, wh.bound).toPandas()


def files(path):
    """Data files of the current days, with the time they were written."""
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/days/**/*.parquet", recursive=True)}


def versions(spark, one):
    """Made-up records: amendments that move, remove and bring back an arrival, late and repeated ones."""
    day = one["arrdate"]

    def row(cicid, filed, **changes):
        return {**one, "cicid": float(cicid), "dtadfile": filed, **changes}

    return [
        row(1, "20160105"), row(1, "20160110", arrdate=day + 1),  # moves to the next day
        row(2, "20160105"), row(2, "20160111", i94port="???"),  # goes
        row(3, "20160105", i94port="???"), row(3, "20160112"),  # comes
        row(4, "20160106"), row(4, None, gender="X"),  # the undated version is the earliest
        row(5, "20160106"), row(5, "20160106"), row(5, "20160113"),  # only filed again
        row(6, "20160107", depdate=day + 3), row(6, "20160107", depdate=day + 5),
        row(7, None, arrdate=day + 9), row(8, "20160114", arrdate=day + 20), row(9, "bad date", arrdate=None),
    ]


def test_any_split_and_order_gives_the_same_fact(spark, stored, scratch):
    wh, dims, one = stored
    rows = versions(spark, one)
    expected = direct(wh, dims, frame(spark, rows))
    assert 5 <= len(expected) < 9
    for seed in range(2):
        order = random.Random(seed).sample(rows, len(rows))
        fact = RefreshedFact(spark, f"{scratch}/{seed}", dims, wh.codebook)
        for part in (order[:7], order[3:10], order[10:]):
            fact.refresh(frame(spark, part))
        assert compare(fact.read(), expected) == []


def test_only_changed_days_are_rewritten(spark, stored, scratch):
    wh, dims, one = stored
    fact = RefreshedFact(spark, scratch, dims, wh.codebook)
    rows = versions(spark, one)
    fact.refresh(frame(spark, rows))
    before, runs = files(scratch), fact.current_days()
    assert fact.refresh(frame(spark, rows)) == 0  # a repeated run
    assert fact.refresh(frame(spark, [{**rows[10], "dtadfile": "20160120"}])) == 0  # the same arrival, filed again
    assert files(scratch) == before and fact.current_days() == runs
    assert fact.refresh(frame(spark, [{**rows[13], "dtadfile": "20160120", "gender": "X"}])) == 1
    changed = {day for day, run in fact.current_days().items() if runs[day] != run}
    assert len(changed) == 1 and {f: t for f, t in files(scratch).items() if f in before} == before


def test_rows_that_stay_in_a_day_are_not_shuffled(spark, stored, scratch, monkeypatch):
    wh, dims, one = stored
    shuffled, write = [], refresh.write_partitioned
    monkeypatch.setattr(refresh, "write_partitioned", lambda df, *rest: shuffled.append(df.count()) or write(df, *rest))
    monkeypatch.setattr(refresh, "PARTS", 2)
    fact = RefreshedFact(spark, scratch, dims, wh.codebook)
    # Made-up arrivals of one day, of which each later run amends one.
    rows = [{**one, "cicid": float(i), "dtadfile": "20160105"} for i in range(200)]
    later = [{**rows[i], "dtadfile": "20160120", "gender": "X"} for i in range(3)]
    for part in (rows, *[[row] for row in later]):
        assert fact.refresh(frame(spark, part)) == 1
    assert shuffled[0] == shuffled[2] == 200 and shuffled[1] < 20 and shuffled[3] < 20
    assert compare(fact.read(), direct(wh, dims, frame(spark, rows + later))) == []


def test_a_stopped_run_leaves_nothing_behind(spark, stored, scratch, monkeypatch):
    wh, dims, one = stored
    fact = RefreshedFact(spark, scratch, dims, wh.codebook)
    rows = versions(spark, one)
    fact.refresh(frame(spark, rows[:6]))
    before = fact.read().toPandas()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(RefreshedFact, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            fact.refresh(frame(spark, rows[6:]))
    assert compare(fact.read(), before) == []
    fact.refresh(frame(spark, rows[6:]))
    assert compare(fact.read(), direct(wh, dims, frame(spark, rows))) == []


def test_runs_take_what_was_filed_since(spark, stored, scratch):
    wh, dims, one = stored
    records = frame(spark, versions(spark, one))
    fact = RefreshedFact(spark, scratch, dims, wh.codebook)
    assert fact.filed_until() is None and fact.read().count() == 0
    ends = filing_periods(records, 3)
    assert len(ends) == 3 and ends[-1] == records.agg(F.max(filing_date())).first()[0]
    refreshed = refresh_in_periods(fact, records, 3)
    assert fact.filed_until() == ends[-1] and compare(refreshed, direct(wh, dims, records)) == []


def test_history_has_one_current_version(spark, stored):
    records = frame(spark, versions(spark, stored[2]))
    history = arrival_record_history(records)
    current = history.where("is_current").drop("valid_from", "valid_to", "is_current")
    assert compare(current, latest_versions(records).toPandas()) == []
    first = [(str(r.valid_from), str(r.valid_to), r.is_current) for r in history.where("cicid = 4").orderBy("valid_from").collect()]
    assert first == [("None", "2016-01-06", False), ("2016-01-06", "None", True)]
    assert history.where("cicid = 5").count() == 2


def test_visitors_of_long_and_open_stays(spark):
    rows = [("NY", "2016-01-01", "2016-01-03"), ("NY", "2016-01-03", "2016-01-03"), ("NY", "1966-01-05", "2016-01-02"),
            ("NY", "2016-01-01", None), ("NY", "2016-01-05", "2016-01-04"), ("CA", "2016-01-10", "2016-01-10")]
    fact = spark.createDataFrame(rows, "code_state string, a string, d string").selectExpr(
        "code_state", "date(a) arrival_date", "date(d) departure_date")
    states = spark.createDataFrame([("NY", "New York"), ("CA", "California")], "state_code string, state_name string")
    got = visitors_present_by_state_day(fact, states)
    assert got.groupBy("code_state").agg(F.sum("visitors")).orderBy("code_state").collect() == [("CA", 1), ("NY", 3 + 1 + 18260)]
    last = got.where("day >= '2015-12-31' and code_state = 'NY'").orderBy("day").collect()
    assert [(str(r.day), r.state_name, r.visitors) for r in last] == [
        ("2015-12-31", "New York", 1), ("2016-01-01", "New York", 2), ("2016-01-02", "New York", 2), ("2016-01-03", "New York", 2)]
