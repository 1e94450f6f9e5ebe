-- Arrivals by ten-year age band and gender.
SELECT CASE WHEN age BETWEEN 0 AND 129 THEN CAST(floor(age / 10) * 10 AS INTEGER) END AS age_band,
       gender, count(*) AS arrivals
FROM fact_arrivals_gated GROUP BY 1, 2
