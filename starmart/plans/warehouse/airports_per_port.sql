-- Airfields per valid port code and type.
SELECT iata_code, type, count(*) AS airfields FROM dim_airport GROUP BY iata_code, type
