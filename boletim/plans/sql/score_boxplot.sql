-- shared
, s AS (SELECT co_escola, ano, nota_mt AS v FROM counting WHERE nota_mt IS NOT NULL),
q AS (
    SELECT co_escola, ano, count(*) AS n,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM s GROUP BY co_escola, ano
)
SELECT q.co_escola, q.ano, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN s.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.v END) AS lower_whisker,
       max(CASE WHEN s.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.v END) AS upper_whisker,
       CAST(count(CASE WHEN s.v < q.q1 - 1.5 * (q.q3 - q.q1) OR s.v > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS BIGINT) AS outliers
FROM q JOIN s ON s.co_escola = q.co_escola AND s.ano = q.ano
GROUP BY q.co_escola, q.ano, q.n, q.q1, q.median, q.q3
