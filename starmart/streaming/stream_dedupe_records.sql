-- Each distinct record once.
SELECT DISTINCT * FROM arrivals
