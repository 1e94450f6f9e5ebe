"""Checks on tables and columns of the caller's choice, and the guard that stops a build."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.operators.checks import check_tables, null_counts, required
from starmart.plans.warehouse import build as B
from starmart.plans.warehouse.model import Warehouse
from starmart.plans.warehouse.wide import denormalized
from starmart.sources.tables import read_inputs


def test_any_tables_and_keys(spark, scratch):
    tables = {
        "orders": ([(1, 10, "a"), (2, 10, "A "), (3, None, "a"), (4, 30, None)], "id int, customer int, code string"),
        "customers": ([(10.0, "a"), (20.0, None)], "id double, code string"),
        "empty": ([], "id int"),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{scratch}/{name}")
    keys = ["orders.customer->customers.id", "orders.code->customers.code", "customers.id->orders.customer",
            "orders.id->orders.id", "orders.id->empty.id", "empty.id->orders.id"]
    got = {(r.check_name, r.subject): (r.found, r.passed)
           for r in check_tables(spark, {name: f"{scratch}/{name}" for name in tables}, keys).collect()}
    assert got == {
        ("rows", "orders"): (4, True), ("rows", "customers"): (2, True), ("rows", "empty"): (0, False),
        ("keys", keys[0]): (2, False),  # 30 and NULL
        ("keys", keys[1]): (2, False),  # "A " and NULL
        ("keys", keys[2]): (1, False), ("keys", keys[3]): (0, True), ("keys", keys[4]): (4, False), ("keys", keys[5]): (0, True),
    }


def test_null_counts_and_guard(spark, scratch):
    df = spark.createDataFrame([(1, ""), (None, "x"), (3, None), (None, None)], "a int, b string")
    assert [tuple(r) for r in null_counts(df, "t").orderBy("column_name").collect()] == [("t", "a", 2, False), ("t", "b", 2, False)]
    assert required(df.where("a is not null and b is not null")).collect() == [(1, "")]
    assert required(df.where("a is not null"), ["a"]).count() == 2
    with pytest.raises(PySparkException, match="NULL in required column b"):
        required(df.where("a is not null")).write.parquet(f"{scratch}/t")


def test_an_unreadable_code_stops_the_build(spark, tables_dir, scratch):
    inputs = read_inputs(spark, tables_dir)
    # A made-up damage: the first entry of the travel modes gets a code too large for a number.
    line = F.when(F.col("line").rlike("^\\s*1\\s*=\\s*'Air'"), F.regexp_replace("line", "1", "99999999999")).otherwise(F.col("line"))
    damaged = replace(inputs, codebook_lines=inputs.codebook_lines.withColumn("line", line))
    with pytest.raises(PySparkException, match="NULL in required column mode_id"):
        B.build_warehouse(damaged, scratch)
    assert not os.path.exists(f"{scratch}/mode/_SUCCESS") and not os.path.exists(f"{scratch}/{B.FACT_NAME}")


def test_repeated_dimension_rows_do_not_repeat_facts(spark, tables_dir):
    wh = Warehouse(read_inputs(spark, tables_dir))
    dims = {name: dim.union(dim) for name, dim in wh.dimensions().items()}
    fact = spark.createDataFrame(wh.fact.limit(50).collect() * 2, wh.fact.schema)
    wide = denormalized(fact, dims, wh.bound)
    assert wide.select(*fact.columns).exceptAll(fact).count() == 0 and wide.count() == 100
    assert wide.where("port_city is null or state_name is null or avg_temperature is null or airfields = 0").count() == 0
