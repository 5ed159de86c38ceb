-- shared
, target AS (SELECT max(ano) AS ano FROM school_census),
yearly AS (
    SELECT ano, avg(nota_mt) AS mean_mt,
           avg(CASE WHEN has_lab = 1 THEN nota_mt END) - avg(CASE WHEN has_lab = 0 THEN nota_mt END) AS lab_gap
    FROM counting GROUP BY ano
),
per_school AS (
    SELECT co_escola, ano, count(nota_mt) AS n, stddev_samp(nota_mt) AS sd FROM counting GROUP BY co_escola, ano
),
intra AS (SELECT ano, avg(sd) AS intra_sd FROM per_school WHERE n >= 2 GROUP BY ano),
socio AS (SELECT ano, avg(socio_index) AS mean_socio FROM profile GROUP BY ano)
SELECT t.ano, y.mean_mt, y.mean_mt - p.mean_mt AS delta_mt, y.lab_gap, s.mean_socio, i.intra_sd
FROM target t
LEFT JOIN yearly y ON y.ano = t.ano
LEFT JOIN yearly p ON p.ano = t.ano - 1
LEFT JOIN socio s ON s.ano = t.ano
LEFT JOIN intra i ON i.ano = t.ano
