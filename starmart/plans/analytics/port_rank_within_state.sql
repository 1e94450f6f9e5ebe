-- Rank of each port by arrivals headed to each state.
WITH c AS (SELECT code_state, code_port, count(*) AS arrivals FROM fact_arrivals_gated
           GROUP BY code_state, code_port)
SELECT *, CAST(rank() OVER (PARTITION BY code_state ORDER BY arrivals DESC) AS INTEGER) AS rank FROM c
