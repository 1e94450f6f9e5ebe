-- Records, open records and stays per country of residence.
SELECT code_country_origin, count(*) AS records,
       count(*) FILTER (WHERE departure_date IS NULL) AS open_records,
       count(*) FILTER (WHERE departure_date >= arrival_date) AS stays,
       avg(departure_date - arrival_date) FILTER (WHERE departure_date >= arrival_date) AS avg_days,
       CAST(max(departure_date - arrival_date) FILTER (WHERE departure_date >= arrival_date) AS INTEGER) AS max_days
FROM fact_arrivals_gated GROUP BY code_country_origin
