-- Share of each travel mode among the arrivals of each arrival month.
WITH c AS (
    SELECT arrival_year, arrival_month, code_mode, count(*) AS arrivals
    FROM fact_arrivals_gated GROUP BY arrival_year, arrival_month, code_mode
)
SELECT c.arrival_year, c.arrival_month, c.code_mode, m.mode_name, c.arrivals,
       c.arrivals / sum(c.arrivals) OVER (PARTITION BY c.arrival_year, c.arrival_month) AS share
FROM c LEFT JOIN dim_mode m ON m.mode_id = c.code_mode
