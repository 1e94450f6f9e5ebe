"""Warehouse build, its checks (passing and failing), incremental loads and stored schemas."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans.warehouse import build as B
from starmart.plans.warehouse.model import Warehouse
from starmart.sources.tables import read_inputs
from tests.support import compare


@pytest.fixture(scope="module")
def built(spark, tables_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("warehouse"))
    report = B.build_warehouse(read_inputs(spark, tables_dir), out)
    return out, {r["table_name"]: r["row_count"] for r in report.collect()}


def test_build_reports_stored_counts(spark, tables_dir, built):
    out, counts = built
    wh = Warehouse(read_inputs(spark, tables_dir))
    assert set(counts) == set(B.TABLE_NAMES)
    assert counts["immigration"] == wh.fact.count() > 0
    assert counts["temperature"] == wh.temperature.count()


def test_rebuild_gives_the_same_warehouse(spark, tables_dir, built):
    out, counts = built
    again = B.build_warehouse(read_inputs(spark, tables_dir), out)
    assert {r["table_name"]: r["row_count"] for r in again.collect()} == counts


def test_stored_fact_is_day_partitioned_and_prunes(spark, built):
    out, _ = built
    fact = B.read_table(spark, out, B.FACT_NAME)
    one_day = fact.where((F.col("arrival_year") == 2016) & (F.col("arrival_month") == 4)
                         & (F.col("arrival_day") == 1))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_year" in plan


def test_checks_pass_on_a_good_build(spark, built):
    out, _ = built
    assert all(r["passed"] for r in B.check_not_empty(spark, out).collect())
    assert all(r["passed"] for r in B.check_foreign_keys(spark, out).collect())
    assert all(r["passed"] for r in B.check_schema_types(spark, out).collect())


def test_checks_fail_on_missing_table_and_orphans(spark, built, scratch):
    out, _ = built
    # A copy of the warehouse whose visa dimension lost a row and whose mode table is missing.
    for name in B.TABLE_NAMES:
        if name == "mode":
            continue
        df = B.read_table(spark, out, name)
        if name == "visa":
            df = df.where(F.col("visa_id") != 2)
        if name == B.FACT_NAME:
            B.write_fact(df, B.table_dir(scratch, name))
        else:
            df.write.parquet(B.table_dir(scratch, name))
    not_empty = {r["table_name"]: (r["row_count"], r["passed"]) for r in B.check_not_empty(spark, scratch).collect()}
    assert not_empty["mode"] == (0, False) and not_empty["visa"][1]
    fk = {r["relation"]: (r["orphan_keys"], r["passed"]) for r in
          B.check_foreign_keys(spark, scratch).where(F.col("relation") != "code_mode->mode.mode_id").collect()}
    assert fk["code_visa->visa.visa_id"] == (1, False)
    types = B.check_schema_types(spark, scratch).where(F.col("table_name") == "mode").collect()
    assert types and not any(r["passed"] for r in types)


def test_incremental_load_in_any_order_with_reloads_equals_the_gated_fact(spark, tables_dir, scratch):
    inputs = read_inputs(spark, tables_dir)
    wh = Warehouse(inputs)
    dims = B.write_dimensions(wh, scratch)
    months = B.reporting_months(inputs.arrivals)
    fact_path = B.table_dir(scratch, B.FACT_NAME)
    order = list(reversed(months)) + months[:2]
    for year, month in order:
        B.load_month(inputs, wh.codebook, dims, fact_path, year, month)
    loaded = B.read_loaded_fact(spark, fact_path)
    assert compare(loaded, wh.fact.toPandas()) == []


def test_rerun_after_a_partial_month_leaves_one_copy(spark, tables_dir, scratch):
    inputs = read_inputs(spark, tables_dir)
    wh = Warehouse(inputs)
    dims = B.write_dimensions(wh, scratch)
    fact_path = B.table_dir(scratch, B.FACT_NAME)
    (first_year, first_month), *rest = B.reporting_months(inputs.arrivals)
    for year, month in rest:
        B.load_month(inputs, wh.codebook, dims, fact_path, year, month)
    # A stopped load of the first month: only part of its rows reached storage.
    month_rows = wh.fact.where((F.col("year") == first_year) & (F.col("month") == first_month))
    partial = month_rows.where(F.pmod(F.col("cicid"), F.lit(3)) == 0)
    from starmart.sources.sinks import write_partitioned

    write_partitioned(partial.drop("year", "month"), B.month_dir(fact_path, first_year, first_month), ["arrival_year", "arrival_month", "arrival_day"])
    B.load_month(inputs, wh.codebook, dims, fact_path, first_year, first_month)
    assert compare(B.read_loaded_fact(spark, fact_path), wh.fact.toPandas()) == []


def test_reports_run_over_the_stored_warehouse(spark, tables_dir, built):
    from starmart.plans.analytics import reports as R

    out, _ = built
    tables = B.stored_tables(spark, out)
    stored = R.arrivals_by_country_month(tables["immigration"], tables["country"])
    wh = Warehouse(read_inputs(spark, tables_dir))
    fresh = R.arrivals_by_country_month(wh.fact, wh.codebook.country)
    assert compare(stored, fresh.toPandas()) == []


def test_stored_warehouse_answers_sql(spark, built):
    out, counts = built
    B.register_views(spark, out, prefix="wh_")
    row = spark.sql("""
        SELECT count(*) AS n, count(DISTINCT f.code_port) AS ports
        FROM wh_immigration f JOIN wh_port p ON p.port_code = f.code_port
        WHERE f.arrival_year = 2016
    """).first()
    assert row["n"] <= counts["immigration"] and row["ports"] >= 1


def test_reloading_a_month_removes_days_it_no_longer_has(spark, tables_dir, scratch):
    from dataclasses import replace

    inputs = read_inputs(spark, tables_dir)
    wh = Warehouse(inputs)
    dims = B.write_dimensions(wh, scratch)
    fact_path = B.table_dir(scratch, B.FACT_NAME)
    (year, month), (other_year, other_month), *_ = B.reporting_months(inputs.arrivals)
    for y, m in ((year, month), (other_year, other_month)):
        B.load_month(inputs, wh.codebook, dims, fact_path, y, m)
    before = B.read_loaded_fact(spark, fact_path).groupBy("year", "month", "arrival_date").count().collect()
    gone = next(r.arrival_date for r in before if (r.year, r.month) == (year, month))
    day = (gone - dt.date(1960, 1, 1)).days
    for arrivals, left in ((inputs.arrivals.where(F.col("arrdate") != day), lambda r: r.arrival_date != gone), (inputs.arrivals.limit(0), lambda r: False)):
        B.load_month(replace(inputs, arrivals=arrivals), wh.codebook, dims, fact_path, year, month)
        after = B.read_loaded_fact(spark, fact_path).groupBy("year", "month", "arrival_date").count().collect()
        assert sorted(after) == sorted(r for r in before if (r.year, r.month) != (year, month) or left(r))
