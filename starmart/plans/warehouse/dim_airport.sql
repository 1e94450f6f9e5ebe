-- Airfields whose IATA code is a port code.
SELECT * FROM airports WHERE iata_code IN (SELECT port_code FROM dim_port)
