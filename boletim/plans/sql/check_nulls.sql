WITH c AS (
    SELECT 'NU_INSCRICAO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NU_INSCRICAO IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'ano' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ano IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'CO_MUNICIPIO_INSCRICAO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CO_MUNICIPIO_INSCRICAO IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'CO_MUNICIPIO_PROVA' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CO_MUNICIPIO_PROVA IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'NO_MUNICIPIO_PROVA' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NO_MUNICIPIO_PROVA IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'SG_UF_PROVA' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SG_UF_PROVA IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'TP_SEXO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE TP_SEXO IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'NU_IDADE' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NU_IDADE IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'TP_ST_CONCLUSAO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE TP_ST_CONCLUSAO IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'CO_ESCOLA' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CO_ESCOLA IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'NU_NOTA_CN' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(NU_NOTA_CN), '[0-9]+([.][0-9]+)?'), false)) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'NU_NOTA_CH' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(NU_NOTA_CH), '[0-9]+([.][0-9]+)?'), false)) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'NU_NOTA_LC' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(NU_NOTA_LC), '[0-9]+([.][0-9]+)?'), false)) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'NU_NOTA_MT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(NU_NOTA_MT), '[0-9]+([.][0-9]+)?'), false)) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'NU_NOTA_REDACAO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(NU_NOTA_REDACAO), '[0-9]+([.][0-9]+)?'), false)) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'SOCIO_RENDA' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SOCIO_RENDA IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'SOCIO_ESCOLARIDADE' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE SOCIO_ESCOLARIDADE IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) AS null_count FROM exam_results
    UNION ALL
    SELECT 'ingested_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) AS null_count FROM exam_results
)
SELECT column_name, rows, null_count, null_count / rows AS null_rate, 0.05 AS threshold, null_count / rows <= 0.05 AS passed FROM c
