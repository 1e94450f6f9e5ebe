-- Clean fact rows that match all eight dimensions.
SELECT * FROM fact_arrivals_clean f
WHERE EXISTS (SELECT 1 FROM dim_demographics d WHERE d.state_code = f.code_state)
  AND EXISTS (SELECT 1 FROM dim_airport a WHERE a.iata_code = f.code_port)
  AND EXISTS (SELECT 1 FROM dim_port p WHERE p.port_code = f.code_port)
  AND EXISTS (SELECT 1 FROM dim_temperature t WHERE t.port_code = f.code_port AND t.month = f.arrival_month)
  AND EXISTS (SELECT 1 FROM dim_country c WHERE c.country_code = f.code_country_origin)
  AND EXISTS (SELECT 1 FROM dim_visa v WHERE v.visa_id = f.code_visa)
  AND EXISTS (SELECT 1 FROM dim_mode m WHERE m.mode_id = f.code_mode)
  AND EXISTS (SELECT 1 FROM dim_state s WHERE s.state_code = f.code_state)
