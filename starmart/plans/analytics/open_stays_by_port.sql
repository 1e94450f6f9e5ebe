-- Records without a departure date, per port.
SELECT code_port, count(*) AS records, count(*) FILTER (WHERE departure_date IS NULL) AS open_records,
       count(*) FILTER (WHERE departure_date IS NULL) / count(*) AS open_share
FROM fact_arrivals_gated GROUP BY code_port
