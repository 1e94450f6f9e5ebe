-- City demographics of known state codes, race counts pivoted into five columns.
SELECT city, state, state_code,
       TRY_CAST(median_age AS DOUBLE) AS median_age,
       TRY_CAST(male_population AS BIGINT) AS male_population,
       TRY_CAST(female_population AS BIGINT) AS female_population,
       TRY_CAST(total_population AS BIGINT) AS total_population,
       TRY_CAST(number_of_veterans AS BIGINT) AS number_of_veterans,
       TRY_CAST(foreign_born AS BIGINT) AS foreign_born,
       TRY_CAST(average_household_size AS DOUBLE) AS average_household_size,
       CAST(coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'American Indian and Alaska Native'), 0) AS INTEGER)
           AS american_indian_and_alaska_native,
       CAST(coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'Asian'), 0) AS INTEGER) AS asian,
       CAST(coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'Black or African-American'), 0) AS INTEGER)
           AS black_or_african_american,
       CAST(coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'Hispanic or Latino'), 0) AS INTEGER)
           AS hispanic_or_latino,
       CAST(coalesce(sum(TRY_CAST("count" AS BIGINT)) FILTER (WHERE race = 'White'), 0) AS INTEGER) AS white
FROM demographics
WHERE state_code IN (SELECT state_code FROM dim_state)
GROUP BY city, state, median_age, male_population, female_population, total_population,
         number_of_veterans, foreign_born, average_household_size, state_code
