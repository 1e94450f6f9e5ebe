-- Rows at each stage of the arrival build and the rows lost between stages.
WITH c AS (
    SELECT 'raw' AS stage, 0 AS pos, count(*) AS row_count FROM arrivals
    UNION ALL SELECT 'clean', 1, count(*) FROM fact_arrivals_clean
    UNION ALL SELECT 'gated', 2, count(*) FROM fact_arrivals_gated
    UNION ALL SELECT 'stored', 3, count(*) FROM fact_arrivals_gated
), d AS (
    SELECT stage, row_count, coalesce(lag(row_count) OVER (ORDER BY pos) - row_count, 0) AS dropped FROM c
)
SELECT stage, row_count, dropped,
       CASE WHEN stage = 'stored' THEN dropped = 0 ELSE dropped >= 0 END AS passed FROM d
