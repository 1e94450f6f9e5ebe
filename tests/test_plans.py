"""Physical plans of every job: no Cartesian products, no row-at-a-time Python, pushed filters."""

from __future__ import annotations

import pytest

from starmart import catalog

# Jobs that write tables or train models run actions while they are built; their plans are
# covered by the reference and model tests.
ACTION_JOBS = {"fact_arrivals_gated", "build_warehouse", "check_not_empty", "check_foreign_keys",
               "check_unique_keys", "check_schema_types", "source_count_reconciliation",
               "incremental_monthly_load", "merge_arrival_amendments", "quarantine_rejected_arrivals",
               "ingest_arrivals", "stream_arrivals_to_fact", "stream_port_day_counts",
               "stream_upsert_latest_records", "stream_dedupe_records", "classify_visa_group",
               "cluster_port_climates", "predict_departure_recorded"}
LAZY_JOBS = [n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n))
             and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__
             and n not in ACTION_JOBS]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cartesian_product_or_python_rows(spark, tables_dir, name):
    df = getattr(catalog, name)(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_arrival_scan_reads_only_needed_columns(spark, tables_dir):
    df = catalog.open_stays_by_port(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "arrivals.parquet" in line and "ReadSchema" in line]
    assert scan and "visapost" not in scan[0] and "occup" not in scan[0]


def test_broadcast_key_sets_are_distinct_unless_rows_are_bounded(spark):
    from pyspark.sql import functions as F

    from starmart.operators.joins import semi_join

    facts = spark.range(100).select((F.col("id") % 5).alias("k"))
    # Made-up dimension: 3 keys repeated over 3,000 rows, like cities sharing a state code.
    dim = spark.range(3000).select((F.col("id") % 3).alias("k"))
    distinct_plan = semi_join(facts, dim, ["k"], bound=3)._jdf.queryExecution().executedPlan().toString()
    trusted_plan = semi_join(facts, dim, ["k"], bound=3, rows_bounded=True)._jdf.queryExecution() \
        .executedPlan().toString()
    broadcast_side = distinct_plan.split("BroadcastExchange")[1]
    assert "HashAggregate" in broadcast_side
    assert "HashAggregate" not in trusted_plan.split("BroadcastExchange")[1]
    assert semi_join(facts, dim, ["k"], bound=3).count() == 60
