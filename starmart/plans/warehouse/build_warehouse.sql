-- Row counts of the nine warehouse tables.
SELECT 'country' AS table_name, count(*) AS row_count FROM dim_country
UNION ALL SELECT 'port', count(*) FROM dim_port
UNION ALL SELECT 'mode', count(*) FROM dim_mode
UNION ALL SELECT 'state', count(*) FROM dim_state
UNION ALL SELECT 'visa', count(*) FROM dim_visa
UNION ALL SELECT 'demographic', count(*) FROM dim_demographics
UNION ALL SELECT 'airport', count(*) FROM dim_airport
UNION ALL SELECT 'temperature', count(*) FROM dim_temperature
UNION ALL SELECT 'immigration', count(*) FROM fact_arrivals_gated
