-- Distinct fact keys with no equal dimension key, per foreign key.
WITH f AS (SELECT * FROM fact_arrivals_gated), r AS (
    SELECT 'code_state->demographic.state_code' AS relation, count(*) AS orphan_keys
    FROM (SELECT DISTINCT code_state FROM f) k
    WHERE NOT EXISTS (SELECT 1 FROM dim_demographics d WHERE d.state_code = k.code_state)
    UNION ALL
    SELECT 'code_port->airport.iata_code', count(*) FROM (SELECT DISTINCT code_port FROM f) k
    WHERE NOT EXISTS (SELECT 1 FROM dim_airport d WHERE d.iata_code = k.code_port)
    UNION ALL
    SELECT 'code_port->port.port_code', count(*) FROM (SELECT DISTINCT code_port FROM f) k
    WHERE NOT EXISTS (SELECT 1 FROM dim_port d WHERE d.port_code = k.code_port)
    UNION ALL
    SELECT 'code_port,arrival_month->temperature.port_code,month', count(*)
    FROM (SELECT DISTINCT code_port, arrival_month FROM f) k
    WHERE NOT EXISTS (SELECT 1 FROM dim_temperature d
                      WHERE d.port_code = k.code_port AND d.month = k.arrival_month)
    UNION ALL
    SELECT 'code_country_origin->country.country_code', count(*)
    FROM (SELECT DISTINCT code_country_origin FROM f) k
    WHERE NOT EXISTS (SELECT 1 FROM dim_country d WHERE d.country_code = k.code_country_origin)
    UNION ALL
    SELECT 'code_visa->visa.visa_id', count(*) FROM (SELECT DISTINCT code_visa FROM f) k
    WHERE NOT EXISTS (SELECT 1 FROM dim_visa d WHERE d.visa_id = k.code_visa)
    UNION ALL
    SELECT 'code_mode->mode.mode_id', count(*) FROM (SELECT DISTINCT code_mode FROM f) k
    WHERE NOT EXISTS (SELECT 1 FROM dim_mode d WHERE d.mode_id = k.code_mode)
    UNION ALL
    SELECT 'code_state->state.state_code', count(*) FROM (SELECT DISTINCT code_state FROM f) k
    WHERE NOT EXISTS (SELECT 1 FROM dim_state d WHERE d.state_code = k.code_state)
)
SELECT relation, orphan_keys, orphan_keys = 0 AS passed FROM r
