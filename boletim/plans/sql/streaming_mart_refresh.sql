-- shared
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, ano ORDER BY ingested_at DESC, source_file DESC) AS r FROM exam_rows
)
SELECT s.co_escola, s.ano, CAST(count(*) AS BIGINT) AS candidates, avg(l.nota_mt) AS avg_mt
FROM latest l JOIN schools s ON l.CO_ESCOLA = s.co_escola AND l.ano = s.ano AND l.exam_mun = s.codigo_municipio
WHERE l.r = 1
GROUP BY s.co_escola, s.ano
