-- shared
, flags AS (
    SELECT co_escola, ano, avg_mt, 'lab' AS facility, has_lab AS flag FROM profile
    UNION ALL SELECT co_escola, ano, avg_mt, 'library', has_library FROM profile
    UNION ALL SELECT co_escola, ano, avg_mt, 'internet', has_internet FROM profile
),
cases AS (
    SELECT n.ano, n.facility, n.flag, n.avg_mt - b.avg_mt AS change
    FROM flags n JOIN flags b ON b.co_escola = n.co_escola AND b.facility = n.facility AND b.ano = n.ano - 1
    WHERE b.flag = 0 AND n.avg_mt IS NOT NULL AND b.avg_mt IS NOT NULL
),
sides AS (
    SELECT ano, facility,
           count(*) FILTER (flag = 1) AS schools_gained, count(*) FILTER (flag = 0) AS schools_without,
           avg(change) FILTER (flag = 1) AS change_gained, avg(change) FILTER (flag = 0) AS change_without,
           var_samp(change) FILTER (flag = 1) AS spread_gained, var_samp(change) FILTER (flag = 0) AS spread_without
    FROM cases GROUP BY ano, facility
)
SELECT ano, facility, schools_gained, schools_without, change_gained, change_without,
       change_gained - change_without AS impact,
       CASE WHEN schools_gained > 1 AND schools_without > 1
            THEN sqrt(spread_gained / schools_gained + spread_without / schools_without) END AS std_error
FROM sides
