-- Duplicated and NULL keys of each dimension.
WITH k AS (
    SELECT 'country' AS table_name, 'country_code' AS key_columns, country_code::VARCHAR AS k,
           country_code IS NULL AS is_null FROM dim_country
    UNION ALL SELECT 'port', 'port_code', port_code, port_code IS NULL FROM dim_port
    UNION ALL SELECT 'mode', 'mode_id', mode_id::VARCHAR, mode_id IS NULL FROM dim_mode
    UNION ALL SELECT 'state', 'state_code', state_code, state_code IS NULL FROM dim_state
    UNION ALL SELECT 'visa', 'visa_id', visa_id::VARCHAR, visa_id IS NULL FROM dim_visa
    UNION ALL SELECT 'temperature', 'port_code,month', port_code || '|' || month::VARCHAR,
                     port_code IS NULL OR month IS NULL FROM dim_temperature
    UNION ALL SELECT 'airport', 'iata_code', iata_code, iata_code IS NULL FROM dim_airport
    UNION ALL SELECT 'demographic', 'state_code', state_code, state_code IS NULL FROM dim_demographics
), per AS (
    SELECT table_name, key_columns, k, is_null, count(*) AS n FROM k
    GROUP BY table_name, key_columns, k, is_null
), t AS (
    SELECT table_name, key_columns,
           count(*) FILTER (WHERE NOT is_null AND n > 1) AS duplicate_keys,
           coalesce(sum(n) FILTER (WHERE is_null), 0) AS null_keys
    FROM per GROUP BY table_name, key_columns
)
SELECT table_name, key_columns, duplicate_keys, CAST(null_keys AS BIGINT) AS null_keys,
       duplicate_keys = 0 AND null_keys = 0 AS passed FROM t
