-- Admission numbers held by at least two distinct record ids.
SELECT admnum, count(DISTINCT cicid) AS visits, min(arrival_date) AS first_arrival,
       max(arrival_date) AS last_arrival
FROM fact_arrivals_gated WHERE admnum IS NOT NULL GROUP BY admnum HAVING count(DISTINCT cicid) >= 2
