-- The three leading carriers per port with their share of the port's named-carrier arrivals.
WITH c AS (
    SELECT code_port, airline, count(*) AS arrivals FROM fact_arrivals_gated
    WHERE airline IS NOT NULL GROUP BY code_port, airline
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY code_port ORDER BY arrivals DESC) AS INTEGER) AS rank,
           arrivals / sum(arrivals) OVER (PARTITION BY code_port) AS share
    FROM c
)
SELECT code_port, airline, arrivals, rank, share FROM r WHERE rank <= 3
