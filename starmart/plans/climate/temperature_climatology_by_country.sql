-- Mean temperature per country and calendar month over all valid readings.
SELECT country, CAST(month(coalesce(try_strptime(dt, '%Y-%m-%d'), try_strptime(dt, '%Y/%m/%d'))) AS INTEGER) AS month,
       count(*) AS readings, avg(average_temperature) AS mean_temperature
FROM temperature_readings
WHERE average_temperature IS NOT NULL AND NOT isnan(average_temperature)
  AND coalesce(try_strptime(dt, '%Y-%m-%d'), try_strptime(dt, '%Y/%m/%d')) IS NOT NULL
GROUP BY 1, 2
