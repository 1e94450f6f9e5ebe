-- The first twenty raw records in a repeatable order.
SELECT * FROM arrivals ORDER BY cicid ASC NULLS FIRST, dtadfile ASC NULLS FIRST, depdate ASC NULLS FIRST LIMIT 20
