-- Arrivals by origin country and visa group with country subtotals and a grand total.
SELECT code_country_origin, code_visa,
       CAST(grouping(code_country_origin) + grouping(code_visa) AS INTEGER) AS grouping_level,
       count(*) AS arrivals
FROM fact_arrivals_gated GROUP BY ROLLUP (code_country_origin, code_visa)
