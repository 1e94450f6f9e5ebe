-- One value per station and month: the mean of the month's distinct valid temperatures.
SELECT city, country, latitude, longitude,
       CAST(date_trunc('month', coalesce(try_strptime(dt, '%Y-%m-%d'), try_strptime(dt, '%Y/%m/%d'))) AS DATE) AS month,
       avg(DISTINCT average_temperature) AS value
FROM temperature_readings
WHERE average_temperature IS NOT NULL AND NOT isnan(average_temperature)
  AND coalesce(try_strptime(dt, '%Y-%m-%d'), try_strptime(dt, '%Y/%m/%d')) IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
