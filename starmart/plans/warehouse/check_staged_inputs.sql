-- Row counts of the five inputs, and arrival codes that the airport and demographic files lack.
SELECT 'rows' AS check_name, 'arrivals' AS subject, count(*) AS found, count(*) > 0 AS passed FROM arrivals
UNION ALL SELECT 'rows', 'codebook_lines', count(*), count(*) > 0 FROM codebook_lines
UNION ALL SELECT 'rows', 'demographics', count(*), count(*) > 0 FROM demographics
UNION ALL SELECT 'rows', 'airports', count(*), count(*) > 0 FROM airports
UNION ALL SELECT 'rows', 'temperature_readings', count(*), count(*) > 0 FROM temperature_readings
UNION ALL SELECT 'keys', 'arrivals.i94port->airports.iata_code', count(*), count(*) = 0
FROM (SELECT DISTINCT i94port FROM arrivals) a WHERE NOT EXISTS (SELECT 1 FROM airports p WHERE p.iata_code = a.i94port)
UNION ALL SELECT 'keys', 'arrivals.i94addr->demographics.state_code', count(*), count(*) = 0
FROM (SELECT DISTINCT i94addr FROM arrivals) a WHERE NOT EXISTS (SELECT 1 FROM demographics d WHERE d.state_code = a.i94addr)
