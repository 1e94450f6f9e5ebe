-- Final counts per port and arrival day over clean records with an arrival date.
SELECT code_port, arrival_date, count(*) AS arrivals FROM fact_arrivals_clean
WHERE arrival_date IS NOT NULL GROUP BY code_port, arrival_date
