-- shared
, s AS (SELECT diretoria, ano, nota_mt AS v FROM counting WHERE nota_mt IS NOT NULL),
q AS (
    SELECT diretoria, ano, count(*) AS n,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM s GROUP BY diretoria, ano
)
SELECT q.diretoria, q.ano, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(s.v) FILTER (s.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(s.v) FILTER (s.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (s.v < q.q1 - 1.5 * (q.q3 - q.q1) OR s.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN s ON s.diretoria IS NOT DISTINCT FROM q.diretoria AND s.ano = q.ano
GROUP BY q.diretoria, q.ano, q.n, q.q1, q.median, q.q3
