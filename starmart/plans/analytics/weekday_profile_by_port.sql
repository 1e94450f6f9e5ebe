-- Arrivals per port and ISO day of the week.
SELECT code_port, CAST(isodow(arrival_date) AS INTEGER) AS weekday, count(*) AS arrivals
FROM fact_arrivals_gated GROUP BY 1, 2
