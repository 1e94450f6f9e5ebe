-- City demographics rolled up to states.
SELECT state_code, count(*) AS cities,
       CAST(sum(total_population) AS BIGINT) AS total_population,
       CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
       CAST(sum(number_of_veterans) AS BIGINT) AS number_of_veterans,
       CAST(sum(american_indian_and_alaska_native) AS BIGINT) AS american_indian_and_alaska_native,
       CAST(sum(asian) AS BIGINT) AS asian,
       CAST(sum(black_or_african_american) AS BIGINT) AS black_or_african_american,
       CAST(sum(hispanic_or_latino) AS BIGINT) AS hispanic_or_latino,
       CAST(sum(white) AS BIGINT) AS white
FROM dim_demographics GROUP BY state_code
