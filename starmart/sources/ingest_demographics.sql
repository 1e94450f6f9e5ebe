-- Staged demographic records equal the raw records.
SELECT * FROM demographics
