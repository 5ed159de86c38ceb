-- shared
, g AS (
    SELECT
        ano,
        count(CASE WHEN has_lab = 1 THEN nota_mt END) AS n1,
        count(CASE WHEN has_lab = 0 THEN nota_mt END) AS n0,
        avg(CASE WHEN has_lab = 1 THEN nota_mt END) AS m1,
        avg(CASE WHEN has_lab = 0 THEN nota_mt END) AS m0,
        var_samp(CASE WHEN has_lab = 1 THEN nota_mt END) AS v1,
        var_samp(CASE WHEN has_lab = 0 THEN nota_mt END) AS v0
    FROM counting GROUP BY ano
)
SELECT
    ano, CAST(n1 AS BIGINT) AS n_with, CAST(n0 AS BIGINT) AS n_without, m1 AS mean_with, m0 AS mean_without,
    m1 - m0 AS gap,
    CASE WHEN n1 >= 2 AND n0 >= 2 AND ((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2) > 0
         THEN (m1 - m0) / sqrt(((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2)) END AS cohen_d
FROM g
