-- Correlation across states between arrivals and surveyed population.
WITH s AS (SELECT CAST(arrivals AS DOUBLE) AS x, CAST(population AS DOUBLE) AS y
           FROM arrivals_per_capita_by_state WHERE population IS NOT NULL)
SELECT count(*) AS states,
       CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation
FROM s
