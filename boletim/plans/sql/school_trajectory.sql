-- shared
, steps AS (
    SELECT b.co_escola, b.ano, a.avg_mt AS before, b.avg_mt AS after,
           CASE WHEN b.avg_mt > a.avg_mt THEN 'growth' ELSE 'decline' END AS direction
    FROM profile a JOIN profile b ON a.co_escola = b.co_escola AND b.ano = a.ano + 1
    WHERE abs(b.avg_mt - a.avg_mt) > 0.000001
),
runs AS (
    SELECT *, ano - row_number() OVER (PARTITION BY co_escola, direction ORDER BY ano) AS run FROM steps
)
SELECT co_escola, CAST(min(ano) - 1 AS INTEGER) AS first_year, max(ano) AS last_year, direction,
       CAST(count(*) AS INTEGER) AS years, arg_min(before, ano) AS first_avg_mt, arg_max(after, ano) AS last_avg_mt,
       arg_max(after, ano) - arg_min(before, ano) AS change
FROM runs GROUP BY co_escola, direction, run
