-- The latest version of each record id: latest file date, then latest departure, NULLs lowest;
-- versions tied on both are ordered by their values column by column (NULL lowest).
WITH v AS (
    SELECT *, row_number() OVER (
        PARTITION BY cicid
        ORDER BY CASE WHEN regexp_matches(dtadfile, '^[0-9]{8}$') THEN try_strptime(dtadfile, '%Y%m%d') END
                     DESC NULLS LAST,
                 CASE WHEN NOT isnan(depdate) THEN depdate END DESC NULLS LAST,
                 "cicid" DESC NULLS LAST,
                 "i94yr" DESC NULLS LAST,
                 "i94mon" DESC NULLS LAST,
                 "i94cit" DESC NULLS LAST,
                 "i94res" DESC NULLS LAST,
                 "i94port" DESC NULLS LAST,
                 "arrdate" DESC NULLS LAST,
                 "i94mode" DESC NULLS LAST,
                 "i94addr" DESC NULLS LAST,
                 "depdate" DESC NULLS LAST,
                 "i94bir" DESC NULLS LAST,
                 "i94visa" DESC NULLS LAST,
                 "count" DESC NULLS LAST,
                 "dtadfile" DESC NULLS LAST,
                 "visapost" DESC NULLS LAST,
                 "occup" DESC NULLS LAST,
                 "entdepa" DESC NULLS LAST,
                 "entdepd" DESC NULLS LAST,
                 "entdepu" DESC NULLS LAST,
                 "matflag" DESC NULLS LAST,
                 "biryear" DESC NULLS LAST,
                 "dtaddto" DESC NULLS LAST,
                 "gender" DESC NULLS LAST,
                 "insnum" DESC NULLS LAST,
                 "airline" DESC NULLS LAST,
                 "admnum" DESC NULLS LAST,
                 "fltno" DESC NULLS LAST,
                 "visatype" DESC NULLS LAST) AS rn
    FROM arrivals
)
SELECT * EXCLUDE (rn) FROM v WHERE rn = 1
