-- Keys of clean fact rows that a dimension lacks, with the rows that have them and those that fail nothing else.
WITH f AS (
    SELECT *, [
        {'relation': 'code_state->demographic.state_code', 'key': code_state, 'm': NULL::INTEGER,
         'ok': EXISTS (SELECT 1 FROM dim_demographics d WHERE d.state_code = c.code_state)},
        {'relation': 'code_port->airport.iata_code', 'key': code_port, 'm': NULL::INTEGER,
         'ok': EXISTS (SELECT 1 FROM dim_airport d WHERE d.iata_code = c.code_port)},
        {'relation': 'code_port->port.port_code', 'key': code_port, 'm': NULL::INTEGER,
         'ok': EXISTS (SELECT 1 FROM dim_port d WHERE d.port_code = c.code_port)},
        {'relation': 'code_port,arrival_month->temperature.port_code,month', 'key': code_port, 'm': arrival_month,
         'ok': EXISTS (SELECT 1 FROM dim_temperature d WHERE d.port_code = c.code_port AND d.month = c.arrival_month)},
        {'relation': 'code_country_origin->country.country_code', 'key': code_country_origin::VARCHAR, 'm': NULL::INTEGER,
         'ok': EXISTS (SELECT 1 FROM dim_country d WHERE d.country_code = c.code_country_origin)},
        {'relation': 'code_visa->visa.visa_id', 'key': code_visa::VARCHAR, 'm': NULL::INTEGER,
         'ok': EXISTS (SELECT 1 FROM dim_visa d WHERE d.visa_id = c.code_visa)},
        {'relation': 'code_mode->mode.mode_id', 'key': code_mode::VARCHAR, 'm': NULL::INTEGER,
         'ok': EXISTS (SELECT 1 FROM dim_mode d WHERE d.mode_id = c.code_mode)},
        {'relation': 'code_state->state.state_code', 'key': code_state, 'm': NULL::INTEGER,
         'ok': EXISTS (SELECT 1 FROM dim_state d WHERE d.state_code = c.code_state)}] AS checks
    FROM fact_arrivals_clean c
), failed AS (
    SELECT len(list_filter(checks, lambda x: NOT x.ok)) AS failures, unnest(checks) AS r FROM f
)
SELECT r.relation AS relation, r.key AS key_value, r.m AS arrival_month, count(*) AS lost,
       count(*) FILTER (failures = 1) AS regained
FROM failed WHERE NOT r.ok GROUP BY ALL
