-- The ten busiest ports per arrival month, ties sharing a rank.
WITH c AS (
    SELECT arrival_year, arrival_month, code_port, count(*) AS arrivals
    FROM fact_arrivals_gated GROUP BY arrival_year, arrival_month, code_port
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY arrival_year, arrival_month ORDER BY arrivals DESC) AS INTEGER) AS rank
    FROM c
)
SELECT arrival_year, arrival_month, code_port, arrivals, rank FROM r WHERE rank <= 10
