-- Arrivals next to the foreign-born share of each state's surveyed population.
WITH c AS (SELECT code_state, count(*) AS arrivals FROM fact_arrivals_gated GROUP BY code_state),
     s AS (SELECT state_code, sum(foreign_born) AS fb, sum(total_population) AS tp FROM dim_demographics
           WHERE foreign_born IS NOT NULL AND total_population IS NOT NULL GROUP BY state_code)
SELECT c.code_state, c.arrivals, CASE WHEN s.tp <> 0 THEN CAST(s.fb AS DOUBLE) / s.tp END AS foreign_born_share
FROM c LEFT JOIN s ON s.state_code = c.code_state
