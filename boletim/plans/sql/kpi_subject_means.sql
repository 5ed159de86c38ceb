-- shared
SELECT
    CASE WHEN grouping(diretoria) = 1 AND grouping(codigo_municipio) = 1 THEN 'total'
         WHEN grouping(diretoria) = 0 THEN 'diretoria' ELSE 'municipio' END AS level,
    ano,
    CASE WHEN grouping(diretoria) = 0 THEN diretoria WHEN grouping(codigo_municipio) = 0 THEN codigo_municipio END AS group_code,
    avg(nota_mt) AS avg_mt, avg(nota_cn) AS avg_cn, avg(nota_ch) AS avg_ch, avg(nota_lc) AS avg_lc, avg(nota_redacao) AS avg_redacao,
    CAST(count(*) AS BIGINT) AS candidates
FROM counting
GROUP BY GROUPING SETS ((ano), (ano, diretoria), (ano, codigo_municipio))
