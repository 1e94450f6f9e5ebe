"""Approximate reports against exact brute force, sampling bounds, and model sanity."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from starmart.operators.sampling import sample_stored_rows
from starmart.plans.analytics import reports as R
from starmart.plans.warehouse.model import Warehouse
from starmart.sources.tables import read_inputs


def fact(spark, tables_dir):
    return Warehouse(read_inputs(spark, tables_dir)).fact


def test_distinct_estimate_within_five_percent(spark, tables_dir):
    f = fact(spark, tables_dir)
    est = {r[0]: r[1] for r in R.approx_distinct_travellers_by_country(f).collect()}
    exact = {r[0]: r[1] for r in f.groupBy("code_country_origin").agg(F.countDistinct("admnum")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_stay_quantiles_within_one_percent_of_rank(spark, tables_dir):
    f = fact(spark, tables_dir)
    got = {r["visatype"]: r for r in R.approx_stay_quantiles_by_visatype(f).collect()}
    stays = (f.where(F.col("departure_date") >= F.col("arrival_date"))
             .select("visatype", F.datediff("departure_date", "arrival_date").alias("d")).toPandas())
    for vt, grp in stays.groupby("visatype", dropna=False):
        lengths = sorted(grp["d"])
        n = len(lengths)
        row = got[None if isinstance(vt, float) and math.isnan(vt) else vt]
        assert row["stays"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lengths) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_frequent_flights_are_exact(spark, tables_dir):
    f = fact(spark, tables_dir)
    named = f.where(F.col("airline").isNotNull() & F.col("fltno").isNotNull())
    total = named.count()
    exact = {(r[0], r[1]): r[2] / total for r in named.groupBy("airline", "fltno").count().collect()}
    got = {(r[0], r[1]): r[2] for r in R.frequent_flights(f, threshold=0.01).collect()}
    assert got.keys() == {k for k, v in exact.items() if v >= 0.01}
    assert all(abs(got[k] - exact[k]) < 1e-12 for k in got)


def test_sample_is_proportional_and_repeatable(spark, tables_dir):
    inputs = read_inputs(spark, tables_dir)

    def sample(seed):
        records = sample_stored_rows(inputs.arrivals, 0.2, seed)
        return Warehouse(replace(inputs, arrivals=records)).fact

    a = sorted(map(str, sample(5).collect()))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert inputs.arrivals.rdd.getNumPartitions() > 1
        assert sorted(map(str, sample(5).collect())) == a != sorted(map(str, sample(6).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    sizes = {(r[0], r[1]): r[2] for r in fact(spark, tables_dir).groupBy("arrival_year", "arrival_month").count().collect()}
    got = {(r[0], r[1]): r[2] for r in sample(5).groupBy("arrival_year", "arrival_month").count().collect()}
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1
