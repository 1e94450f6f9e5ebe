-- Record ids with arrival and departure dates decoded from SAS day counts.
WITH d AS (
    SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid,
           DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
           DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure_date
    FROM arrivals
)
SELECT cicid, arrival_date, departure_date, CAST(year(arrival_date) AS INTEGER) AS arrival_year,
       CAST(month(arrival_date) AS INTEGER) AS arrival_month, CAST(day(arrival_date) AS INTEGER) AS arrival_day
FROM d
