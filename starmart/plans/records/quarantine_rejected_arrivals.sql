-- Records the cleaning step rejects, with the first failed check.
WITH r AS (
    SELECT *,
           CASE WHEN NOT coalesce(TRY_CAST(trunc(i94cit) AS INTEGER) IN (SELECT country_code FROM dim_country), false)
                THEN 'citizenship'
                WHEN NOT coalesce(TRY_CAST(trunc(i94res) AS INTEGER) IN (SELECT country_code FROM dim_country), false)
                THEN 'residence'
                WHEN NOT coalesce(i94port IN (SELECT port_code FROM dim_port), false) THEN 'port'
                WHEN NOT coalesce(TRY_CAST(trunc(i94mode) AS INTEGER) IN (SELECT mode_id FROM dim_mode), false)
                THEN 'mode'
                WHEN NOT coalesce(TRY_CAST(trunc(i94visa) AS INTEGER) IN (SELECT visa_id FROM dim_visa), false)
                THEN 'visa'
           END AS reject_reason
    FROM arrivals
)
SELECT * FROM r WHERE reject_reason IS NOT NULL
