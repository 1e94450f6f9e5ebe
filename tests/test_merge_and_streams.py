"""Keyed merges, streaming jobs and their restarts, on invented records split into files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

import pytest
from starmart.operators.merge import KeyedTable, latest_per_key
from starmart.plans.records.arrivals import amendment_order, latest_versions, merge_arrival_amendments
from starmart.sources.tables import read_input
from starmart.streaming import (
    stream_dedupe_records, stream_port_day_counts, stream_upsert_latest_records,
)
from tests.support import compare
from tests.test_warehouse import arrival, frame


def versions(spark):
    """Made-up versions of three records: amendments, a NULL file date, ties and repeats."""
    return frame(spark, [
        arrival(cicid=1.0, dtadfile="20160401", depdate=None),
        arrival(cicid=1.0, dtadfile="20160410", depdate=20560.0),
        arrival(cicid=1.0, dtadfile="20160405", depdate=20570.0),
        arrival(cicid=2.0, dtadfile=None, depdate=20600.0),
        arrival(cicid=2.0, dtadfile="20160402", depdate=None),
        arrival(cicid=3.0, dtadfile="20160402", depdate=20550.0),
        arrival(cicid=3.0, dtadfile="20160402", depdate=20551.0),
        arrival(cicid=3.0, dtadfile="20160402", depdate=20551.0),
    ])


def test_latest_version_rule(spark):
    got = {r["cicid"]: (r["dtadfile"], r["depdate"]) for r in latest_versions(versions(spark)).collect()}
    assert got == {1.0: ("20160410", 20560.0), 2.0: ("20160402", None), 3.0: ("20160402", 20551.0)}


def test_merge_in_pieces_in_any_order_or_twice_gives_one_table(spark, scratch):
    df = versions(spark)
    once = merge_arrival_amendments(df, f"{scratch}/once")
    pieces = merge_arrival_amendments(df, f"{scratch}/pieces", pieces=3)
    table = KeyedTable(spark, f"{scratch}/reverse", "cicid", amendment_order())
    rows = df.collect()
    for r in reversed(rows):
        table.merge(spark.createDataFrame([r], df.schema))
    table.merge(df)
    assert compare(pieces, once.toPandas()) == []
    assert compare(table.read(), once.toPandas()) == []


def test_latest_per_key_handles_one_hot_key(spark):
    hot = spark.range(20000).select(F.lit(7).alias("k"), F.col("id").alias("v"))
    assert latest_per_key(hot, "k", [F.col("v")]).collect()[0]["v"] == 19999


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one per hash bucket of the record id."""
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        piece = df.where(F.pmod(F.xxhash64("cicid", "dtadfile", "depdate"), F.lit(parts)) == i)
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        for name in os.listdir(f"{folder}/tmp{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/tmp{i}/{name}", f"{folder}/part{i}.parquet")


def test_streaming_upsert_equals_batch_merge_across_restarts(spark, scratch, tables_dir):
    arrivals = read_input(spark, tables_dir, "arrivals")
    src = f"{scratch}/src"
    split_into_files(spark, arrivals.where(F.pmod(F.col("cicid").cast("long"), F.lit(2)) == 0), f"{src}a", 2)
    split_into_files(spark, arrivals.where(F.pmod(F.col("cicid").cast("long"), F.lit(2)) == 1), f"{src}b", 2)
    os.makedirs(src)
    for sub in ("a", "b"):
        for name in os.listdir(f"{src}{sub}"):
            if name.endswith(".parquet") and sub == "a":
                os.rename(f"{src}{sub}/{name}", f"{src}/{sub}{name}")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    stream_upsert_latest_records(spark, src, table, ckpt)
    for name in os.listdir(f"{src}b"):
        if name.endswith(".parquet"):
            os.rename(f"{src}b/{name}", f"{src}/b{name}")
    got = stream_upsert_latest_records(spark, src, table, ckpt)
    assert compare(got, latest_versions(arrivals).toPandas()) == []


def test_streaming_dedupe_and_counts_match_batch(spark, scratch, tables_dir):
    from starmart.plans.codebook import CodeBook
    from starmart.plans.warehouse.model import clean_fact

    arrivals = read_input(spark, tables_dir, "arrivals")
    src = f"{scratch}/src"
    split_into_files(spark, arrivals, src, 3)
    deduped = stream_dedupe_records(spark, src, f"{scratch}/dedupe", f"{scratch}/dedupe_ckpt")
    assert compare(deduped, arrivals.distinct().toPandas()) == []
    cb = CodeBook(read_input(spark, tables_dir, "codebook_lines"))
    counts = stream_port_day_counts(spark, src, cb, f"{scratch}/counts", f"{scratch}/counts_ckpt")
    batch = (clean_fact(arrivals, cb).where(F.col("arrival_date").isNotNull())
             .groupBy("code_port", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals")))
    assert compare(counts, batch.toPandas()) == []
    # Rerunning with nothing new neither loses nor double-counts.
    again = stream_port_day_counts(spark, src, cb, f"{scratch}/counts", f"{scratch}/counts_ckpt")
    assert compare(again, batch.toPandas()) == []


def test_many_small_files_share_batches(spark, scratch, tables_dir):
    arrivals = read_input(spark, tables_dir, "arrivals").limit(400).cache()
    arrivals.repartition(50).write.parquet(f"{scratch}/src")
    size = sum(f.stat().st_size for f in Path(f"{scratch}/src").glob("*.parquet"))
    got = stream_dedupe_records(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt", batch_bytes=size // 3)
    assert compare(got, arrivals.distinct().toPandas()) == []
    batches = list(Path(f"{scratch}/ckpt/commits").glob("[0-9]*"))
    assert 3 <= len(batches) <= 5


def test_small_merge_rewrites_only_its_bucket(spark, scratch):
    df = versions(spark)
    table = KeyedTable(spark, f"{scratch}/keyed", "cicid", amendment_order(), buckets=8)
    table.merge(df)
    before = table._folders()
    table.merge(frame(spark, [arrival(cicid=1.0, dtadfile="20160420", depdate=20580.0)]))
    after = table._folders()
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(changed) == 1
    got = {r["cicid"]: r["dtadfile"] for r in table.read().collect()}
    assert got == {1.0: "20160420", 2.0: "20160402", 3.0: "20160402"}


def test_streaming_fact_ingest_resumes_without_loss_or_repeats(spark, scratch, tables_dir):
    from starmart.plans.codebook import CodeBook
    from starmart.plans.warehouse.model import clean_fact
    from starmart.streaming import stream_arrivals_to_fact

    arrivals = read_input(spark, tables_dir, "arrivals")
    cb = CodeBook(read_input(spark, tables_dir, "codebook_lines"))
    src, later = f"{scratch}/src", f"{scratch}/later"
    split_into_files(spark, arrivals.where(F.col("i94mon") <= 6), src, 2)
    split_into_files(spark, arrivals.where(F.col("i94mon") > 6), later, 2)
    fact, ckpt = f"{scratch}/fact", f"{scratch}/ckpt"
    first = stream_arrivals_to_fact(spark, src, cb, fact, ckpt)
    assert first.count() == clean_fact(arrivals.where(F.col("i94mon") <= 6), cb).count()
    for name in os.listdir(later):
        if name.endswith(".parquet"):
            os.rename(f"{later}/{name}", f"{src}/late_{name}")
    stream_arrivals_to_fact(spark, src, cb, fact, ckpt)
    again = stream_arrivals_to_fact(spark, src, cb, fact, ckpt)
    assert compare(again, clean_fact(arrivals, cb).toPandas()) == []


def test_a_keyed_table_keeps_its_buckets_and_few_old_folders(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/kept", "k", [F.col("v")], buckets=2)
    for version in range(4):
        table.merge(spark.range(50).selectExpr("id as k", f"{version} as v"))
    assert {r.v for r in table.read().collect()} == {3} and table.read().count() == 50
    assert len(list(Path(f"{scratch}/kept").glob("v-*/kt_bucket=*"))) == 4
    with pytest.raises(ValueError):
        KeyedTable(spark, f"{scratch}/kept", "k", [F.col("v")], buckets=3).read()
