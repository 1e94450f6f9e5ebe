-- Mean temperature per port and calendar month over all years and same-named cities.
WITH valid AS (
    SELECT upper(city) AS city_key,
           month(coalesce(try_strptime(dt, '%Y-%m-%d'), try_strptime(dt, '%Y/%m/%d'))) AS month,
           average_temperature
    FROM temperature_readings
    WHERE average_temperature IS NOT NULL AND NOT isnan(average_temperature) AND dt IS NOT NULL
), monthly AS (
    SELECT city_key, month, avg(average_temperature) AS mean FROM valid GROUP BY city_key, month
)
SELECT p.port_code, CAST(m.month AS INTEGER) AS month, round_even(m.mean * 100, 0) / 100 AS avg_temperature
FROM monthly m JOIN dim_port p ON p.port_city = m.city_key
