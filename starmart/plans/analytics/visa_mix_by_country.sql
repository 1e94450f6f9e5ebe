-- Share of each visa group among the arrivals of each origin country.
WITH c AS (
    SELECT code_country_origin, code_visa, count(*) AS arrivals
    FROM fact_arrivals_gated GROUP BY code_country_origin, code_visa
)
SELECT c.code_country_origin, c.code_visa, v.visa_type, c.arrivals,
       c.arrivals / sum(c.arrivals) OVER (PARTITION BY c.code_country_origin) AS share
FROM c LEFT JOIN dim_visa v ON v.visa_id = c.code_visa
