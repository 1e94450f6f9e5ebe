-- One copy of each distinct raw record.
SELECT DISTINCT * FROM arrivals
