SELECT 'exam_results' AS table_name, CAST(count(*) AS BIGINT) AS record_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT NU_INSCRICAO, ano FROM exam_results WHERE NU_INSCRICAO IS NOT NULL AND ano IS NOT NULL)) AS BIGINT) AS distinct_keys,
       max(ingested_at) AS last_update, min(ano) AS first_year, max(ano) AS last_year, '0.1.0' AS pipeline_version
FROM exam_results
UNION ALL
SELECT 'school_census', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT CO_ENTIDADE, ano FROM school_census WHERE CO_ENTIDADE IS NOT NULL AND ano IS NOT NULL)) AS BIGINT),
       max(updated_at), min(ano), max(ano), '0.1.0'
FROM school_census
