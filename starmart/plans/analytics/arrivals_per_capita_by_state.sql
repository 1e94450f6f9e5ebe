-- Arrivals per 100,000 residents of each state's surveyed cities.
WITH c AS (SELECT code_state, count(*) AS arrivals FROM fact_arrivals_gated GROUP BY code_state),
     p AS (SELECT state_code, sum(total_population) AS population FROM dim_demographics GROUP BY state_code)
SELECT c.code_state, c.arrivals, CAST(p.population AS BIGINT) AS population,
       CASE WHEN p.population <> 0 THEN CAST(c.arrivals AS DOUBLE) * 100000 / CAST(p.population AS DOUBLE) END AS per_100k
FROM c LEFT JOIN p ON p.state_code = c.code_state
