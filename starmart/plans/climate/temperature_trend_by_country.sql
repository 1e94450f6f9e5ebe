-- Ten times the least-squares slope of yearly mean temperature against year, per country.
WITH y AS (
    SELECT country, year(coalesce(try_strptime(dt, '%Y-%m-%d'), try_strptime(dt, '%Y/%m/%d'))) AS year,
           avg(average_temperature) AS value
    FROM temperature_readings
    WHERE average_temperature IS NOT NULL AND NOT isnan(average_temperature)
      AND coalesce(try_strptime(dt, '%Y-%m-%d'), try_strptime(dt, '%Y/%m/%d')) IS NOT NULL
    GROUP BY 1, 2
)
SELECT country, count(*) AS years, regr_slope(value, CAST(year AS DOUBLE)) * 10 AS trend_per_decade
FROM y GROUP BY country
