-- Arrivals per port of entry and arrival day, with the port's city.
SELECT f.code_port, p.port_city, f.arrival_date, count(*) AS arrivals
FROM fact_arrivals_gated f LEFT JOIN dim_port p ON p.port_code = f.code_port
GROUP BY f.code_port, p.port_city, f.arrival_date
