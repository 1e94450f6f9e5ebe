-- Once the whole input has streamed, the stored fact holds the clean fact rows.
SELECT * FROM fact_arrivals_clean
