-- Annual means of complete station years and their departure from the 1961-1990 mean.
WITH y AS (
    SELECT city, country, latitude, longitude, CAST(year(month) AS INTEGER) AS year,
           avg(value) AS annual_mean, count(*) AS months
    FROM station_months GROUP BY 1, 2, 3, 4, 5
), c AS (SELECT * FROM y WHERE months = 12)
SELECT city, country, latitude, longitude, year, annual_mean,
       annual_mean - avg(CASE WHEN year BETWEEN 1961 AND 1990 THEN annual_mean END)
           OVER (PARTITION BY city, country, latitude, longitude) AS anomaly
FROM c
