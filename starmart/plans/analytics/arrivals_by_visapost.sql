-- Arrivals per issuing office and visa group, with the ports they used.
SELECT visapost, code_visa, count(*) AS arrivals, count(DISTINCT code_port) AS ports
FROM fact_arrivals_gated GROUP BY visapost, code_visa
