-- Gender split of arrivals per country of residence.
WITH c AS (
    SELECT code_country_origin, count(*) AS arrivals,
           count(*) FILTER (WHERE gender = 'F') AS female,
           count(*) FILTER (WHERE gender = 'M') AS male,
           count(*) FILTER (WHERE gender IS NOT NULL AND gender <> 'F' AND gender <> 'M') AS other,
           count(*) FILTER (WHERE gender IS NULL) AS unknown
    FROM fact_arrivals_gated GROUP BY code_country_origin
)
SELECT *, CASE WHEN female + male > 0 THEN female / (female + male) END AS female_share FROM c
