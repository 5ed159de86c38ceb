-- shared
SELECT exam_mun AS codigo_municipio_inscricao, ano,
       avg(nota_mt) AS avg_mt, avg(nota_cn) AS avg_cn, avg(nota_ch) AS avg_ch, avg(nota_lc) AS avg_lc, avg(nota_redacao) AS avg_redacao,
       CAST(count(*) AS BIGINT) AS count_inscritos
FROM exam_clean GROUP BY 1, 2
