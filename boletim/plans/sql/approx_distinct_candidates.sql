SELECT ano, CO_MUNICIPIO_PROVA, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT NU_INSCRICAO) AS BIGINT) AS distinct_candidates
FROM exam_results GROUP BY 1, 2
