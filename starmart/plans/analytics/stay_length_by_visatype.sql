-- Records, open and invalid records and stay lengths per class of admission.
SELECT visatype, count(*) AS records,
       count(*) FILTER (WHERE departure_date IS NULL) AS open_records,
       count(*) FILTER (WHERE departure_date < arrival_date) AS invalid_records,
       count(*) FILTER (WHERE departure_date >= arrival_date) AS stays,
       avg(departure_date - arrival_date) FILTER (WHERE departure_date >= arrival_date) AS avg_days,
       CAST(min(departure_date - arrival_date) FILTER (WHERE departure_date >= arrival_date) AS INTEGER) AS min_days,
       CAST(max(departure_date - arrival_date) FILTER (WHERE departure_date >= arrival_date) AS INTEGER) AS max_days
FROM fact_arrivals_gated GROUP BY visatype
