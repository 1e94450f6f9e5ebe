-- Nearest station with valid readings per port and calendar month: every airfield against every station.
WITH place AS (
    SELECT DISTINCT iata_code AS port_code, TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS lat,
           TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lon
    FROM dim_airport
), station AS (
    SELECT latitude, longitude, month(dt) AS month, avg(average_temperature) AS mean
    FROM ingest_temperatures
    WHERE average_temperature IS NOT NULL AND dt IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
), pair AS (
    SELECT port_code, month, mean, latitude, longitude,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
               + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lon - longitude) / 2), 2)))) AS km
    FROM place, station
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT port_code, CAST(month AS INTEGER) AS month, km AS distance_km, mean AS avg_temperature
FROM pair
QUALIFY row_number() OVER (PARTITION BY port_code, month ORDER BY round(km, 6), latitude DESC, longitude DESC) = 1
