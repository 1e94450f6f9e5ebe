-- Open records with the next arrival of the same admission number on a later day.
WITH v AS (SELECT *, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date FROM merge_arrival_amendments)
SELECT TRY_CAST(trunc(o.cicid) AS BIGINT) AS cicid, o.admnum, o.arrival_date,
       (SELECT min(l.arrival_date) FROM v l WHERE l.admnum = o.admnum AND l.arrival_date > o.arrival_date) AS departed_by
FROM v o WHERE o.depdate IS NULL OR isnan(o.depdate)
