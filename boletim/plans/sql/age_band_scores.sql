-- shared
SELECT ano,
       CAST(CASE WHEN idade >= 30 THEN 30 WHEN idade >= 25 THEN 25 WHEN idade >= 20 THEN 20 WHEN idade >= 19 THEN 19
                 WHEN idade >= 18 THEN 18 WHEN idade >= 17 THEN 17 WHEN idade >= 0 THEN 0 END AS INTEGER) AS band_start,
       CAST(count(*) AS BIGINT) AS candidates,
       avg(nota_mt) AS avg_mt, avg(nota_cn) AS avg_cn, avg(nota_ch) AS avg_ch, avg(nota_lc) AS avg_lc, avg(nota_redacao) AS avg_redacao
FROM exam_rows
GROUP BY 1, 2
