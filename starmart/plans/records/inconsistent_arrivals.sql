-- Records that break a rule between their fields, with the names of all broken rules.
WITH v AS (
    SELECT *, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrived,
           CASE WHEN regexp_matches(dtadfile, '^[0-9]{8}$') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS filed,
           CASE WHEN regexp_matches(dtaddto, '^[0-9]{8}$') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted
    FROM arrivals
), r AS (
    SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, dtadfile, list_filter([
        CASE WHEN depdate < arrdate AND NOT isnan(arrdate) THEN 'departure' END,
        CASE WHEN i94yr - biryear - i94bir NOT IN (0, 1) AND NOT isnan(i94yr - biryear - i94bir) THEN 'age' END,
        CASE WHEN matflag = 'M' AND (depdate IS NULL OR isnan(depdate)) THEN 'match' END,
        CASE WHEN filed < arrived THEN 'filed' END,
        CASE WHEN admitted < arrived THEN 'admitted' END], lambda x: x IS NOT NULL) AS failed_rules
    FROM v
)
SELECT * FROM r WHERE len(failed_rules) > 0
