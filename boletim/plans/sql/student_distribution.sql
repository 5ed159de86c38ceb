-- shared
, latest AS (SELECT max(ano) AS ano FROM school_census),
busiest AS (
    SELECT co_escola FROM counting WHERE ano = (SELECT ano FROM latest)
    GROUP BY co_escola ORDER BY count(*) DESC, co_escola LIMIT 1
),
one AS (SELECT * FROM counting WHERE co_escola = (SELECT co_escola FROM busiest) AND ano = (SELECT ano FROM latest)),
long AS (
    SELECT 'mt' AS subject, nota_mt AS score FROM one UNION ALL SELECT 'cn', nota_cn FROM one
    UNION ALL SELECT 'ch', nota_ch FROM one UNION ALL SELECT 'lc', nota_lc FROM one
    UNION ALL SELECT 'redacao', nota_redacao FROM one
)
SELECT subject, CAST(floor(score / 50.0) * 50.0 AS DOUBLE) AS bin_start, CAST(count(*) AS BIGINT) AS students
FROM long WHERE score IS NOT NULL GROUP BY 1, 2
