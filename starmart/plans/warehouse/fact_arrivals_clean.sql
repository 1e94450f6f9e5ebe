-- Typed and decoded arrival records with known country, port, mode and visa codes.
WITH typed AS (
    SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, i94port AS code_port, i94addr AS code_state,
           visapost, occup, entdepa, entdepd, entdepu, matflag, dtaddto, gender, insnum, airline,
           admnum, fltno, visatype,
           TRY_CAST(trunc(i94visa) AS INTEGER) AS code_visa,
           TRY_CAST(trunc(i94mode) AS INTEGER) AS code_mode,
           TRY_CAST(trunc(i94res) AS INTEGER) AS code_country_origin,
           TRY_CAST(trunc(i94cit) AS INTEGER) AS code_country_city,
           TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
           TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
           TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year,
           TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
           TRY_CAST(trunc("count") AS INTEGER) AS counter_summary,
           DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
           DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure_date
    FROM arrivals
)
SELECT *, CAST(year(arrival_date) AS INTEGER) AS arrival_year,
       CAST(month(arrival_date) AS INTEGER) AS arrival_month,
       CAST(day(arrival_date) AS INTEGER) AS arrival_day
FROM typed
WHERE code_country_city IN (SELECT country_code FROM dim_country)
  AND code_country_origin IN (SELECT country_code FROM dim_country)
  AND code_port IN (SELECT port_code FROM dim_port)
  AND code_mode IN (SELECT mode_id FROM dim_mode)
  AND code_visa IN (SELECT visa_id FROM dim_visa)
