WITH v AS (
    SELECT 'LABORATORIO_CIENCIAS' AS column_name, LABORATORIO_CIENCIAS AS raw_value FROM school_census
    UNION ALL SELECT 'BIBLIOTECA', BIBLIOTECA FROM school_census
    UNION ALL SELECT 'INTERNET', INTERNET FROM school_census
)
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(CASE WHEN raw_value IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS flag,
       CAST(CASE WHEN lower(trim(raw_value)) IN ('1', 'sim', 's', 'true') THEN 1 ELSE 0 END AS INTEGER) AS folded_flag
FROM v GROUP BY column_name, raw_value
