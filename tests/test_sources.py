"""Readers: declared schemas, delimited text with awkward fields, staging round trips."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart import schemas
from starmart.sources import ingest as I
from starmart.sources.delimited import write_delimited
from starmart.sources.tables import SchemaMismatch, read_declared, read_input
from tests.support import compare


def test_one_odd_file_among_many_fails(spark, tables_dir, scratch):
    arrivals = read_input(spark, tables_dir, "arrivals")
    for k in range(6):
        arrivals.limit(5).coalesce(1).write.mode("append").parquet(f"{scratch}/good")
    staged = I.ingest_arrivals(spark, f"{scratch}/good", f"{scratch}/staged")
    assert staged.count() == 30 and staged.dtypes == arrivals.dtypes
    odd = {"lacks": arrivals.drop("occup"), "type": arrivals.withColumn("i94bir", F.col("i94bir").cast("int")), "more": arrivals.withColumn("x", F.lit(1))}
    for name, rows in odd.items():
        arrivals.limit(5).write.parquet(f"{scratch}/{name}")
        rows.limit(5).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        with pytest.raises((SchemaMismatch, PySparkException), match="occup|differ"):
            I.ingest_arrivals(spark, f"{scratch}/{name}", f"{scratch}/staged-{name}")


def test_declared_schema_mismatch_fails(spark, scratch):
    spark.createDataFrame([(1, "x")], "cicid int, i94port string").write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{scratch}/bad", schemas.ARRIVALS_DDL)


def test_airports_csv_keeps_quoted_commas_text_na_and_nulls(spark, scratch):
    text = ("ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,"
            "iata_code,local_code,coordinates\n"
            'A1,small_airport,"Field, North",12,NA,XX,XX-A,Town,,ABC,,"-1.5, 2.25"\n')
    with open(f"{scratch}/airports.csv", "w") as f:
        f.write(text)
    row = I.ingest_airports(spark, f"{scratch}/airports.csv", f"{scratch}/staged").collect()[0]
    assert row["name"] == "Field, North" and row["continent"] == "NA"
    assert row["coordinates"] == "-1.5, 2.25" and row["gps_code"] is None


def test_demographics_round_trip_renames_headers_and_keeps_values(spark, tables_dir, scratch):
    raw = read_input(spark, tables_dir, "demographics")
    header = {v: k for k, v in schemas.DEMOGRAPHICS_HEADER.items()}
    write_delimited(raw, f"{scratch}/csv", sep=";", header_names=header)
    staged = I.ingest_demographics(spark, f"{scratch}/csv", f"{scratch}/staged")
    assert staged.columns == schemas.column_names(schemas.DEMOGRAPHICS_DDL)
    assert compare(staged, raw.toPandas()) == []


def test_temperatures_are_typed(spark, scratch):
    text = ("dt,average_temperature,average_temperature_uncertainty,city,country,latitude,longitude\n"
            "1850-04-01,10.5,0.2,Alder,Land,57.05N,10.33W\n"
            "1850/05/01,NaN,,Alder,Land,1.5S,2E\n"
            "1850-06-01,,,Alder,Land,north,2E\n")
    with open(f"{scratch}/t.csv", "w") as f:
        f.write(text)
    rows = sorted(I.ingest_temperatures(spark, f"{scratch}/t.csv", f"{scratch}/staged").collect(),
                  key=lambda r: r["dt"])
    assert [r["dt"].month for r in rows] == [4, 5, 6]
    assert (rows[0]["latitude"], rows[0]["longitude"]) == (57.05, -10.33)
    assert rows[1]["average_temperature"] is None and rows[1]["latitude"] == -1.5
    assert rows[2]["latitude"] is None


def test_arrivals_are_staged_unchanged(spark, tables_dir, scratch):
    staged = I.ingest_arrivals(spark, f"{tables_dir}/arrivals.parquet", f"{scratch}/staged")
    assert compare(staged, read_input(spark, tables_dir, "arrivals").toPandas()) == []


def test_delimited_round_trip_keeps_edge_spaces_separators_and_nulls(spark, scratch):
    rows = [("Alder ", " Alpha", "a;b", None), ("Birch", "", 'say "hi"', "x")]
    df = spark.createDataFrame(rows, "city string, state string, note string, extra string")
    write_delimited(df, f"{scratch}/csv", sep=";")
    from starmart.sources.delimited import read_delimited

    back = read_delimited(spark, f"{scratch}/csv", sep=";", columns=df.columns)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0][:3] == ("Alder ", " Alpha", "a;b") and got[0][3] is None
    assert got[1][0] == "Birch" and got[1][2] == 'say "hi"'


def test_command_line_lists_and_runs_jobs(spark, tables_dir, scratch, capsys):
    from starmart.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "build_warehouse:" in listed and "dim_port:" in listed
    assert main(["dim_mode", tables_dir, "--out", f"{scratch}/modes"]) == 0
    assert spark.read.parquet(f"{scratch}/modes").count() == 4


def test_a_full_overwrite_ignores_the_session_setting(spark, scratch):
    from starmart.sources.sinks import write_partitioned

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for days in (5, 2):
            write_partitioned(spark.range(days).selectExpr("id", "id as day"), f"{scratch}/t", ["day"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_an_empty_last_line_counts(spark, scratch):
    from starmart.sources.text import read_text_lines

    with open(f"{scratch}/lines.txt", "w", newline="") as f:
        f.write("a\n\n")
    assert [(r.line_no, r.line) for r in read_text_lines(spark, f"{scratch}/lines.txt").collect()] == [(1, "a"), (2, "")]
