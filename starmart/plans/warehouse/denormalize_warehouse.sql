-- Each gated fact row with names, temperature, airfields and population looked up in the dimensions.
SELECT f.*,
       (SELECT min(port_city) FROM dim_port d WHERE d.port_code = f.code_port) AS port_city,
       (SELECT min(state_name) FROM dim_state d WHERE d.state_code = f.code_state) AS state_name,
       (SELECT min(country_name) FROM dim_country d WHERE d.country_code = f.code_country_origin) AS residence_country,
       (SELECT min(country_name) FROM dim_country d WHERE d.country_code = f.code_country_city) AS citizenship_country,
       (SELECT min(visa_type) FROM dim_visa d WHERE d.visa_id = f.code_visa) AS visa_type,
       (SELECT min(mode_name) FROM dim_mode d WHERE d.mode_id = f.code_mode) AS mode_name,
       (SELECT min(avg_temperature) FROM dim_temperature d
        WHERE d.port_code = f.code_port AND d.month = f.arrival_month) AS avg_temperature,
       (SELECT count(*) FROM dim_airport d WHERE d.iata_code = f.code_port) AS airfields,
       (SELECT CAST(sum(total_population) AS BIGINT) FROM dim_demographics d WHERE d.state_code = f.code_state) AS state_population,
       (SELECT CAST(sum(foreign_born) AS BIGINT) FROM dim_demographics d WHERE d.state_code = f.code_state) AS state_foreign_born
FROM fact_arrivals_gated f
