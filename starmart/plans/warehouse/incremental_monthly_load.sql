-- After every month is loaded, the stored fact holds exactly the gated fact rows.
SELECT * FROM fact_arrivals_gated
