-- Arrivals per port and month next to the port's arrivals in the calendar month before.
WITH c AS (
    SELECT code_port, arrival_year, arrival_month, count(*) AS arrivals
    FROM fact_arrivals_gated GROUP BY code_port, arrival_year, arrival_month
)
SELECT c.code_port, c.arrival_year, c.arrival_month, c.arrivals,
       coalesce(p.arrivals, 0) AS previous, c.arrivals - coalesce(p.arrivals, 0) AS change
FROM c LEFT JOIN c p ON p.code_port = c.code_port
 AND p.arrival_year * 12 + p.arrival_month = c.arrival_year * 12 + c.arrival_month - 1
