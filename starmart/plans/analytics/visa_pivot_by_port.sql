-- Arrivals per port with one column per visa group.
SELECT code_port, count(*) FILTER (WHERE code_visa = 1) AS visa_1,
       count(*) FILTER (WHERE code_visa = 2) AS visa_2,
       count(*) FILTER (WHERE code_visa = 3) AS visa_3, count(*) AS total
FROM fact_arrivals_gated GROUP BY code_port
