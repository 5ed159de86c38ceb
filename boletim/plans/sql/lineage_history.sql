WITH files AS (
    SELECT source_file, min(ingested_at) AS loaded_at, count(*) AS rows_loaded, count(DISTINCT NU_INSCRICAO) AS candidates,
           min(ano) AS ano_min, max(ano) AS ano_max
    FROM exam_results GROUP BY source_file
)
SELECT 'exam_results' AS entity, source_file, loaded_at, CAST(rows_loaded AS BIGINT) AS rows_loaded,
       CAST(candidates AS BIGINT) AS candidates, ano_min, ano_max,
       CAST(rank() OVER (ORDER BY loaded_at) AS INTEGER) AS run_order
FROM files
