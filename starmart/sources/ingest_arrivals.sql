-- Staged arrival records equal the raw records.
SELECT * FROM arrivals
