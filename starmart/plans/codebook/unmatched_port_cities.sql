-- Ports whose city equals no upper-cased city of a reading with a temperature.
SELECT port_code, port_city FROM dim_port p
WHERE NOT EXISTS (
    SELECT 1 FROM temperature_readings t
    WHERE t.average_temperature IS NOT NULL AND NOT isnan(t.average_temperature)
      AND upper(t.city) = p.port_city)
