-- Admitted records (valid MMddyyyy admitted-until date) and overstays per class of admission.
WITH a AS (
    SELECT visatype, departure_date,
           CASE WHEN regexp_matches(dtaddto, '^[0-9]{8}$') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until
    FROM fact_arrivals_gated
), c AS (
    SELECT visatype, count(*) FILTER (WHERE until IS NOT NULL) AS admitted,
           count(*) FILTER (WHERE until IS NOT NULL AND departure_date > until) AS overstays
    FROM a GROUP BY visatype
)
SELECT visatype, admitted, overstays, overstays / admitted AS overstay_rate FROM c WHERE admitted > 0
