-- Arrivals per destination state and arrival month, with the state's name.
SELECT f.code_state, s.state_name, f.arrival_year, f.arrival_month, count(*) AS arrivals
FROM fact_arrivals_gated f LEFT JOIN dim_state s ON s.state_code = f.code_state
GROUP BY f.code_state, s.state_name, f.arrival_year, f.arrival_month
