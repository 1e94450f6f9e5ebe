"""Rows that are the only one with their key are neither grouped nor joined."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators import merge
from starmart.operators.merge import KeyedTable
from starmart.operators.shared import split_by_keys, split_by_repeats
from starmart.plans.records.arrivals import arrival_record_history, dedupe_arrivals, implied_departures, latest_versions
from starmart.session import table_path
from starmart.sources.tables import read_input
from starmart.streaming.jobs import exact_file_glob, stream_upsert_latest_records


def test_split_by_repeats_is_safe_for_any_value(spark):
    twice = [(None, "a"), (None, "a"), (float("nan"), "b"), (float("nan"), "b"), (0.0, None), (-0.0, None)]
    df = spark.createDataFrame([*twice, *[(float(i), "c") for i in range(1, 1001)]], "x double, y string")
    alone, shared = split_by_repeats(df, ["x", "y"])
    assert alone.where("y is null or y <> 'c'").count() == 0 and shared.where("y is null or y <> 'c'").count() == 6
    assert alone.count() > 950 and alone.count() + shared.count() == 1006


def test_split_by_keys_finds_every_key(spark):
    df = spark.range(1000).withColumn("text", F.lit("t"))
    outside, maybe = split_by_keys(df, spark.range(10, 20), "id")
    assert outside.where("id between 10 and 19").count() == 0 and maybe.where("id between 10 and 19").count() == 10
    assert outside.count() > 950 and outside.count() + maybe.count() == 1000


@pytest.mark.parametrize("job", [dedupe_arrivals, latest_versions, arrival_record_history])
def test_records_filed_once_pass_beside_the_grouping(spark, tables_dir, job):
    plan = job(read_input(spark, tables_dir, "arrivals"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union")


def test_open_records_are_joined_only_to_days_with_a_later_arrival(spark):
    # Made-up records: traveller 7 comes on days 1 and 3, traveller 8 twice on day 1.
    rows = [(1, 7, 1, None), (2, 7, 3, None), (3, 8, 1, None), (4, 8, 1, 2), (5, None, 1, None), (6, 7, None, None), (7, 7, 1, 2)]
    records = spark.createDataFrame([tuple(None if v is None else float(v) for v in row) for row in rows],
                                    "cicid double, admnum double, arrdate double, depdate double").withColumn("dtadfile", F.lit("20160101"))
    left = implied_departures(records)
    assert {r.cicid: str(r.departed_by) for r in left.collect()} == {1: "1960-01-04", 2: "None", 3: "None", 5: "None", 6: "None"}
    assert "Filter isnotnull(departed_by" in left._jdf.queryExecution().optimizedPlan().toString()


def test_a_merge_groups_only_shared_keys(spark, scratch, monkeypatch):
    grouped, group = [], merge.greatest_per_key
    monkeypatch.setattr(merge, "greatest_per_key", lambda df, *rest: grouped.append(df.count()) or group(df, *rest))
    table = KeyedTable(spark, scratch, "id", [F.col("v")], buckets=2)
    table.merge(spark.range(1000).withColumn("v", F.lit(1)))
    got = table.merge(spark.range(995, 1005).withColumn("v", F.lit(2)))
    assert got.count() == 1005 and got.where("v = 2").count() == 10
    assert grouped[0] < 50 and 10 <= grouped[1] < 60


def test_deduped_zeros_have_no_sign(spark):
    df = spark.createDataFrame([(1, -0.0), (2, -0.0), (2, 0.0), (3, None)], "id int, x double")
    assert sorted((r.id, str(r.x)) for r in dedupe_arrivals(df).collect()) == [(1, "0.0"), (2, "0.0"), (3, "None")]


def test_streaming_upsert_keeps_no_batch_in_memory(spark, tables_dir, scratch, monkeypatch):
    kept, merged = [], KeyedTable.merge
    monkeypatch.setattr(KeyedTable, "merge", lambda self, batch: kept.append(batch.is_cached) or merged(self, batch))
    source = exact_file_glob(table_path(tables_dir, "arrivals"))
    assert stream_upsert_latest_records(spark, source, f"{scratch}/table", f"{scratch}/checkpoint").count() > 0
    assert kept and not any(kept)
