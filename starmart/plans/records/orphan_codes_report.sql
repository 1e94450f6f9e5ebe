-- Raw code values missing from their code book dimension, with the rows carrying each.
WITH cells AS (
    SELECT 'i94cit' AS column_name, i94cit AS num, NULL::VARCHAR AS txt FROM arrivals
    UNION ALL SELECT 'i94res', i94res, NULL FROM arrivals
    UNION ALL SELECT 'i94port', NULL, i94port FROM arrivals
    UNION ALL SELECT 'i94mode', i94mode, NULL FROM arrivals
    UNION ALL SELECT 'i94visa', i94visa, NULL FROM arrivals
    UNION ALL SELECT 'i94addr', NULL, i94addr FROM arrivals
), orphan AS (
    SELECT * FROM cells c WHERE NOT (
        (c.column_name IN ('i94cit', 'i94res') AND c.num IN (SELECT CAST(country_code AS DOUBLE) FROM dim_country))
        OR (c.column_name = 'i94port' AND c.txt IN (SELECT port_code FROM dim_port))
        OR (c.column_name = 'i94mode' AND c.num IN (SELECT CAST(mode_id AS DOUBLE) FROM dim_mode))
        OR (c.column_name = 'i94visa' AND c.num IN (SELECT CAST(visa_id AS DOUBLE) FROM dim_visa))
        OR (c.column_name = 'i94addr' AND c.txt IN (SELECT state_code FROM dim_state))
    ) OR (c.num IS NULL AND c.txt IS NULL)
)
SELECT column_name,
       CASE WHEN txt IS NOT NULL THEN txt
            WHEN num IS NULL THEN NULL
            WHEN num = trunc(num) THEN CAST(CAST(num AS BIGINT) AS VARCHAR)
            ELSE CAST(num AS VARCHAR) END AS code,
       count(*) AS rows
FROM orphan GROUP BY 1, 2
