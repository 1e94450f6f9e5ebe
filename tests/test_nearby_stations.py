"""Temperatures from the nearest station, on small hand-worked places."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starmart.plans.climate.nearby import CUBE, LEVELS, in_cubes, port_temperatures_by_distance

AIRFIELD = "iata_code string, coordinates string"
READING = ("dt string, average_temperature double, average_temperature_uncertainty double, city string, country string, "
           "latitude string, longitude string")


def readings(spark, *rows):
    return spark.createDataFrame([(dt, t, None, "A", "B", lat, lon) for dt, t, lat, lon in rows], READING)


def found(spark, airfields, table):
    got = port_temperatures_by_distance(spark.createDataFrame(airfields, AIRFIELD), table).collect()
    return {(r.port_code, r.month): (r.distance_km, r.avg_temperature) for r in got}


def test_nearest_station_with_readings_in_the_month(spark):
    table = readings(
        spark, ("2000-01-01", 1.0, "0.00N", "179.00W"), ("2001/01/01", 3.0, "0.00N", "179.00W"), ("2000-01-01", 9.0, "0.00N", "170.00E"),
        ("2000-02-01", None, "0.00N", "179.00W"), ("2000-02-01", float("nan"), "0.00N", "179.00W"), ("2000-02-01", 9.0, "0.00N", "170.00E"),
        ("2000-01-01", 50.0, "unknown", "170.00E"))
    got = found(spark, [("PAC", "179.0, 0.0"), ("BAD", "north, 3"), ("BAD", None), ("BAD", "10, 95")], table)
    degree = 6371 * 3.141592653589793 / 180
    assert got == {("PAC", 1): (pytest.approx(2 * degree), 2.0),  # across the date line
                   ("PAC", 2): (pytest.approx(9 * degree), 9.0)}


def test_ties_go_north_then_east_and_far_stations_are_found(spark):
    table = readings(spark, ("2000-01-01", 1.0, "1.00S", "0.00E"), ("2000-01-01", 2.0, "1.00N", "0.00E"),
                     ("2000-02-01", 3.0, "0.00N", "1.00W"), ("2000-02-01", 4.0, "0.00N", "1.00E"))
    got = found(spark, [("TIE", "0, 0"), ("FAR", "180, 0")], table)
    assert [got["TIE", 1][1], got["TIE", 2][1], got["FAR", 1][1], got["FAR", 2][1]] == [2.0, 4.0, 2.0, 4.0]
    assert got["FAR", 1][0] > 19_000


def test_each_port_gets_its_least_distance(spark):
    """Made-up places all over the earth, in clusters, against every pair."""
    from math import asin, cos, radians, sin, sqrt

    r = random.Random(8)
    spots = [(round(r.uniform(0, 89), 2), round(r.uniform(0, 179), 2)) for _ in range(12)]
    stations = [(round(min(a + r.random(), 90), 2), round(b + r.random(), 2)) for a, b in spots for _ in range(15)]
    ports = [(f"P{i}", r.uniform(-90, 90), r.uniform(-180, 180)) for i in range(60)] + [(f"Q{i}", a, b) for i, (a, b) in enumerate(spots)]
    got = found(spark, [(p, f"{lon}, {lat}") for p, lat, lon in ports],
                readings(spark, *[("2000-01-01", float(i), f"{a:.2f}N", f"{b:.2f}E") for i, (a, b) in enumerate(stations)]))

    def km(a, b, c, d):
        a, b, c, d = map(radians, (a, b, c, d))
        return 2 * 6371 * asin(min(1, sqrt(sin((a - c) / 2) ** 2 + cos(a) * cos(c) * sin((b - d) / 2) ** 2)))

    assert len(got) == len(ports)
    for port, lat, lon in ports:
        assert got[port, 1][0] == pytest.approx(min(km(lat, lon, *s) for s in stations))


def test_no_rows(spark):
    assert found(spark, [("PAC", "179.0, 0.0")], readings(spark).limit(0)) == {}
    assert port_temperatures_by_distance(spark.createDataFrame([], AIRFIELD), readings(spark, ("2000-01-01", 1.0, "1.00S", "0.00E"))).count() == 0


def test_a_station_across_a_border_is_found_among_few(spark):
    """Made-up airfields on both sides of a border between the widest cubes find their neighbours in small ones."""
    places = spark.createDataFrame([(0.0, 90.0 + side / 100) for side in (-30, -1, 1, 30)], "lat double, lon double")
    stations = spark.createDataFrame([(0.0, 90.0 + side / 100) for side in (-29, 0, 2, 31)], "lat double, lon double")
    every_level = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    met = (in_cubes(places, "lat", "lon", every_level, around=True)
           .join(in_cubes(stations, "lat", "lon", every_level).select(*CUBE), CUBE).groupBy("lon").agg(F.min("level").alias("level")).collect())
    assert len(met) == 4 and max(r.level for r in met) <= 2  # cubes about 3 km wide
