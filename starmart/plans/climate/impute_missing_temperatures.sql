-- Each station's months from first to last valid one, gaps filled by linear interpolation.
WITH span AS (
    SELECT city, country, latitude, longitude, min(month) AS first_m, max(month) AS last_m
    FROM station_months GROUP BY 1, 2, 3, 4
), grid AS (
    SELECT s.city, s.country, s.latitude, s.longitude, CAST(g.m AS DATE) AS month
    FROM span s, LATERAL (SELECT unnest(generate_series(s.first_m, s.last_m, INTERVAL 1 MONTH)) AS m) g
), j AS (
    SELECT g.*, v.value, year(g.month) * 12 + month(g.month) AS idx FROM grid g
    LEFT JOIN station_months v ON v.city = g.city AND v.country = g.country
     AND v.latitude = g.latitude AND v.longitude = g.longitude AND v.month = g.month
), n AS (
    SELECT j.*,
           (SELECT max(k.idx) FROM j k WHERE k.city = j.city AND k.country = j.country AND k.latitude = j.latitude
               AND k.longitude = j.longitude AND k.value IS NOT NULL AND k.idx <= j.idx) AS i0,
           (SELECT min(k.idx) FROM j k WHERE k.city = j.city AND k.country = j.country AND k.latitude = j.latitude
               AND k.longitude = j.longitude AND k.value IS NOT NULL AND k.idx >= j.idx) AS i1
    FROM j
)
SELECT n.city, n.country, n.latitude, n.longitude, n.month,
       CASE WHEN n.value IS NOT NULL THEN n.value
            ELSE a.value + (b.value - a.value) * (n.idx - n.i0) / (n.i1 - n.i0) END AS average_temperature,
       n.value IS NULL AS imputed
FROM n
JOIN j a ON a.city = n.city AND a.country = n.country AND a.latitude = n.latitude AND a.longitude = n.longitude AND a.idx = n.i0
JOIN j b ON b.city = n.city AND b.country = n.country AND b.latitude = n.latitude AND b.longitude = n.longitude AND b.idx = n.i1
