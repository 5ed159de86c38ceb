-- shared
, candidate_years AS (
    SELECT * FROM exam_results
    QUALIFY row_number() OVER (PARTITION BY NU_INSCRICAO, ano ORDER BY ingested_at DESC, source_file DESC) = 1
)
SELECT c.ano, s.codigo_municipio AS municipio_escola, c.CO_MUNICIPIO_PROVA AS municipio_prova, count(*) AS candidates
FROM candidate_years c
JOIN schools s ON s.co_escola = c.CO_ESCOLA AND s.ano = c.ano
WHERE s.codigo_municipio <> c.CO_MUNICIPIO_PROVA
GROUP BY ALL
