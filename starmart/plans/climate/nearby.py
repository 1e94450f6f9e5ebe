"""Monthly temperatures of each port from the nearest station that has them.

Comparing every airfield with every station grows with the product of both. Instead, space is cut into
cubes of many sizes, each twice as wide as the one before. The two cubes nearest to an airfield along each
axis, eight in all, hold every station within half a cube's side of it. The smallest such cubes that hold a
station, around any airfield of a port, bound the distance between the port and its nearest station, so only
stations in somewhat larger cubes are compared with the port's airfields. As an airfield looks across the
borders of its own cube, a station close to it is found in small cubes wherever the borders lie. The widest
cube holds the whole earth, so every airfield finds a station. All steps are joins on equal cubes and grouped
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.climate.series import typed_readings, valid_readings

EARTH_KM = 6371.0
SMALLEST_KM = 0.78125
LEVELS = 15  # the cubes of the last level are 12,800 km wide, more than the earth
CUBE = ["level", "cx", "cy", "cz"]


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def airfield_places(airfields: DataFrame) -> DataFrame:
    """``port_code``, ``lat`` and ``lon`` of airfields whose ``longitude, latitude`` text can be read."""
    parts = F.split("coordinates", ",")
    number = lambda n: F.trim(F.get(parts, F.lit(n))).try_cast("double")
    return (airfields.select(F.col("iata_code").alias("port_code"), number(1).alias("lat"), number(0).alias("lon"), F.size(parts).alias("n"))
            .where("n = 2 and abs(lat) <= 90 and abs(lon) <= 180").drop("n").distinct())


def station_months(readings: DataFrame) -> DataFrame:
    """Mean of all valid readings per place and calendar month; cities with equal coordinates are one station."""
    return (typed_readings(valid_readings(readings)).where("abs(latitude) <= 90 and abs(longitude) <= 180")
            .groupBy(F.col("latitude").alias("station_lat"), F.col("longitude").alias("station_lon"), F.month("dt").alias("month"))
            .agg(F.avg("average_temperature").alias("mean")))


def in_cubes(places: DataFrame, lat: str, lon: str, levels: Column, around: bool = False) -> DataFrame:
    """Each place once per level with the cube it lies in or, with ``around``, with each of the eight nearest cubes."""
    phi, lam = F.radians(lat), F.radians(lon)
    axes = {"cx": F.cos(phi) * F.cos(lam), "cy": F.cos(phi) * F.sin(lam), "cz": F.sin(phi)}
    side = F.lit(SMALLEST_KM) * F.pow(F.lit(2.0), F.col("level"))
    cubes = places.withColumn("level", F.explode(levels))
    if not around:
        return cubes.withColumns({name: F.floor((axis + 1) * EARTH_KM / side) for name, axis in axes.items()})
    lower = cubes.withColumns({name: F.floor((axis + 1) * EARTH_KM / side - 0.5) for name, axis in axes.items()})
    for name in axes:
        lower = lower.withColumn(name, F.explode(F.array(F.col(name), F.col(name) + 1)))
    return lower


def port_temperatures_by_distance(airfields: DataFrame, readings: DataFrame) -> DataFrame:
    """Per port and calendar month: distance to the nearest station with valid readings, and their mean.

    A port lies where its airfields lie. Months in which no station has readings have no row. Of equally near
    stations (to the millimetre) the most northerly counts, then the most easterly.
    """
    places, means = airfield_places(airfields), station_months(readings)
    every_level, last = F.sequence(F.lit(0), F.lit(LEVELS - 1)), LEVELS - 1
    # The months of a station, or of all stations in a cube, are bits of one number.
    stations = in_cubes(means.groupBy("station_lat", "station_lon").agg(F.expr("sum(shiftleft(1, month))").alias("months")),
                        "station_lat", "station_lon", every_level)
    has_month = lambda month: F.col("months").bitwiseAND(1 << month) != 0
    found = (in_cubes(places, "lat", "lon", every_level, around=True)
             .join(stations.groupBy(*CUBE).agg(F.bit_or("months").alias("months")), CUBE).groupBy("port_code")
             .agg(*[F.min(F.when(has_month(month), F.col("level"))).alias(f"m{month}") for month in range(1, 13)]))
    # A station found is at most 2.6 sides away: one and a half along each axis. Cubes eight times as wide reach four.
    wider = F.array(*[F.struct(F.least(F.col(f"m{month}") + 3, F.lit(last)).alias("level"), F.lit(1 << month).alias("bit"))
                      for month in range(1, 13)])
    search = (found.select("port_code", F.explode(wider).alias("s")).where("s.level is not null")
              .groupBy("port_code", "s.level").agg(F.sum("s.bit").alias("wanted")))
    near = (in_cubes(places.join(search.withColumnRenamed("level", "at"), "port_code"), "lat", "lon", F.array("at"), around=True)
            .join(stations, CUBE).withColumn("months", F.col("months").bitwiseAND(F.col("wanted"))).where("months <> 0")
            .withColumn("km", distance_km(F.col("lat"), F.col("lon"), F.col("station_lat"), F.col("station_lon"))))
    months = F.explode(F.filter(F.sequence(F.lit(1), F.lit(12)), lambda month: F.getbit("months", month) == 1))
    best = F.min(F.struct(F.round("km", 6), -F.col("station_lat"), -F.col("station_lon"), "km", "station_lat", "station_lon"))
    nearest = near.withColumn("month", months).groupBy("port_code", "month").agg(best.alias("best")).select("port_code", "month", "best.*")
    return (nearest.join(means, ["station_lat", "station_lon", "month"])
            .select("port_code", "month", F.col("km").alias("distance_km"), F.col("mean").alias("avg_temperature")))
