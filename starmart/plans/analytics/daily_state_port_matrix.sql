-- Arrivals per destination state, port of entry and arrival day, with the names of both.
SELECT f.code_state, s.state_name, f.code_port, p.port_city, f.arrival_date, count(*) AS arrivals
FROM fact_arrivals_gated f LEFT JOIN dim_state s ON s.state_code = f.code_state
LEFT JOIN dim_port p ON p.port_code = f.code_port
GROUP BY ALL
