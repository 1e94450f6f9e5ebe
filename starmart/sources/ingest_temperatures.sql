-- Temperature readings typed: dates, temperatures without NaN, signed coordinates.
SELECT CAST(coalesce(try_strptime(dt, '%Y-%m-%d'), try_strptime(dt, '%Y/%m/%d')) AS DATE) AS dt,
       CASE WHEN NOT isnan(average_temperature) THEN average_temperature END AS average_temperature,
       CASE WHEN NOT isnan(average_temperature_uncertainty) THEN average_temperature_uncertainty END
           AS average_temperature_uncertainty,
       city, country,
       CASE WHEN regexp_matches(latitude, '^[0-9]+(\.[0-9]+)?[NS]$')
            THEN CAST(regexp_extract(latitude, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE)
                 * CASE WHEN ends_with(latitude, 'S') THEN -1 ELSE 1 END END AS latitude,
       CASE WHEN regexp_matches(longitude, '^[0-9]+(\.[0-9]+)?[EW]$')
            THEN CAST(regexp_extract(longitude, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE)
                 * CASE WHEN ends_with(longitude, 'W') THEN -1 ELSE 1 END END AS longitude
FROM temperature_readings
