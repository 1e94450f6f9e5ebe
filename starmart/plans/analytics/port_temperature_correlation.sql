-- Correlation of arrivals with the port's monthly mean temperature, per month and overall.
WITH c AS (
    SELECT code_port, arrival_month, count(*) AS arrivals FROM fact_arrivals_gated
    GROUP BY code_port, arrival_month
), p AS (
    SELECT c.arrival_month, CAST(c.arrivals AS DOUBLE) AS x, t.avg_temperature AS y
    FROM c JOIN dim_temperature t ON t.port_code = c.code_port AND t.month = c.arrival_month
)
SELECT arrival_month, count(*) AS pairs,
       CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation
FROM p GROUP BY ROLLUP (arrival_month)
