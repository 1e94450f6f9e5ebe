-- Daily arrivals and the running total.
WITH d AS (SELECT arrival_date, count(*) AS arrivals FROM fact_arrivals_gated GROUP BY arrival_date)
SELECT arrival_date, arrivals, CAST(sum(arrivals) OVER (ORDER BY arrival_date) AS BIGINT) AS cumulative FROM d
