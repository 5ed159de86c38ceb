-- shared
, m AS (
    SELECT co_escola, ano,
           avg(nota_mt) AS avg_mt, avg(nota_cn) AS avg_cn, avg(nota_ch) AS avg_ch, avg(nota_lc) AS avg_lc, avg(nota_redacao) AS avg_redacao,
           count(*) AS count_inscritos, avg(socio_row) AS socio_index
    FROM counting WHERE idade BETWEEN 17 AND 19 GROUP BY co_escola, ano
)
SELECT s.co_escola, s.ano, s.nome, s.rede, s.diretoria, s.codigo_municipio,
       m.avg_mt, m.avg_cn, m.avg_ch, m.avg_lc, m.avg_redacao, CAST(m.count_inscritos AS BIGINT) AS count_inscritos,
       s.infra_index, m.socio_index
FROM schools_idx s LEFT JOIN m ON m.co_escola = s.co_escola AND m.ano = s.ano
WHERE s.rede IN ('estadual', 'municipal') AND m.socio_index BETWEEN 0.2 AND 0.8
