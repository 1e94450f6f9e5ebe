-- Staged airfields equal the raw records.
SELECT * FROM airports
