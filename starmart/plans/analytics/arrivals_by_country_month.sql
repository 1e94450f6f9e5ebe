-- Arrivals per origin country and arrival month, with the country's name.
SELECT f.code_country_origin AS country_code, c.country_name, f.arrival_year, f.arrival_month,
       count(*) AS arrivals
FROM fact_arrivals_gated f LEFT JOIN dim_country c ON c.country_code = f.code_country_origin
GROUP BY f.code_country_origin, c.country_name, f.arrival_year, f.arrival_month
