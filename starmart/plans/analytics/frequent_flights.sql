-- Flights carrying at least 0.1% of the arrivals that name both carrier and flight number.
WITH c AS (SELECT airline, fltno, count(*) AS n FROM fact_arrivals_gated
           WHERE airline IS NOT NULL AND fltno IS NOT NULL GROUP BY airline, fltno)
SELECT airline, fltno, n / (SELECT sum(n) FROM c) AS share_estimate FROM c
WHERE n / (SELECT sum(n) FROM c) >= 0.001
