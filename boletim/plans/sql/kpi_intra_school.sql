-- shared
, per_school AS (
    SELECT co_escola, ano, count(nota_mt) AS n, stddev_samp(nota_mt) AS sd FROM counting GROUP BY co_escola, ano
)
SELECT ano, CAST(count(*) AS BIGINT) AS schools, avg(sd) AS mean_sd FROM per_school WHERE n >= 2 GROUP BY ano
