-- Records whose arrival date lies outside the reporting month of their file.
WITH d AS (
    SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
           TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
           DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date
    FROM arrivals WHERE arrdate IS NOT NULL
), p AS (SELECT *, make_date(year, month, 1) AS period FROM d)
SELECT cicid, year, month, arrival_date, CAST(period - arrival_date AS INTEGER) AS days_before_period
FROM p WHERE arrival_date < period OR arrival_date > last_day(period)
