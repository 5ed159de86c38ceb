-- shared
, factors AS (
    SELECT ano, 'has_lab' AS factor, CAST(has_lab AS DOUBLE) AS x, avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao FROM profile
    UNION ALL SELECT ano, 'has_library', CAST(has_library AS DOUBLE), avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao FROM profile
    UNION ALL SELECT ano, 'has_internet', CAST(has_internet AS DOUBLE), avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao FROM profile
    UNION ALL SELECT ano, 'infra_index', CAST(infra_index AS DOUBLE), avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao FROM profile
),
pairs AS (
    SELECT ano, factor, 'mt' AS subject, x, avg_mt AS y FROM factors
    UNION ALL SELECT ano, factor, 'cn', x, avg_cn FROM factors
    UNION ALL SELECT ano, factor, 'ch', x, avg_ch FROM factors
    UNION ALL SELECT ano, factor, 'lc', x, avg_lc FROM factors
    UNION ALL SELECT ano, factor, 'redacao', x, avg_redacao FROM factors
),
agg AS (
    SELECT ano, factor, subject,
           count(CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN 1 END) AS n,
           max(x) FILTER (y IS NOT NULL) > min(x) FILTER (y IS NOT NULL) AS x_varies,
           max(y) FILTER (x IS NOT NULL) - min(y) FILTER (x IS NOT NULL) > 1e-9 AS y_varies,
           var_samp(CASE WHEN y IS NOT NULL THEN x END) AS vx,
           var_samp(CASE WHEN x IS NOT NULL THEN y END) AS vy,
           covar_samp(x, y) AS cxy
    FROM pairs GROUP BY ano, factor, subject
)
SELECT ano, factor, subject, CAST(n AS BIGINT) AS n,
       CASE WHEN x_varies AND y_varies THEN cxy / sqrt(vx * vy) END AS r
FROM agg
