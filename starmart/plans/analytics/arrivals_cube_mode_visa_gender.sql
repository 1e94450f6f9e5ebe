-- Arrivals over every subset of travel mode, visa group and gender.
SELECT code_mode, code_visa, gender,
       CAST(grouping(code_mode, code_visa, gender) AS INTEGER) AS grouping_id, count(*) AS arrivals
FROM fact_arrivals_gated GROUP BY CUBE (code_mode, code_visa, gender)
