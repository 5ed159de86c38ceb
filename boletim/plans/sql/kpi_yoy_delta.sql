-- shared
, yearly AS (
    SELECT CAST(NULL AS VARCHAR) AS group_code, ano, avg(nota_mt) AS mean FROM counting GROUP BY ano
)
SELECT y.group_code, y.ano, y.mean, p.mean AS prev_mean, y.mean - p.mean AS delta
FROM yearly y LEFT JOIN yearly p ON p.ano = y.ano - 1
