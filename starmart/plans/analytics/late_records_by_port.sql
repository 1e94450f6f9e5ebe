-- Clean records that arrived before their reporting month, per port and lateness band.
WITH d AS (
    SELECT code_port, make_date(year, month, 1) - arrival_date AS days FROM fact_arrivals_clean
    WHERE arrival_date IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
)
SELECT code_port,
       CASE WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            ELSE 'over 90' END AS lateness,
       count(*) AS records, CAST(max(days) AS INTEGER) AS max_days_before
FROM d WHERE days > 0 GROUP BY 1, 2
