-- shared
, total AS (SELECT count(*) AS n FROM exam_clean),
nulls AS (
    SELECT 'null_rate:NU_NOTA_CN' AS "check", count(*) FILTER (WHERE nota_cn IS NULL) / count(*) AS observed, 0.3 AS "limit" FROM exam_clean
    UNION ALL SELECT 'null_rate:NU_NOTA_CH', count(*) FILTER (WHERE nota_ch IS NULL) / count(*), 0.3 FROM exam_clean
    UNION ALL SELECT 'null_rate:NU_NOTA_LC', count(*) FILTER (WHERE nota_lc IS NULL) / count(*), 0.3 FROM exam_clean
    UNION ALL SELECT 'null_rate:NU_NOTA_MT', count(*) FILTER (WHERE nota_mt IS NULL) / count(*), 0.3 FROM exam_clean
    UNION ALL SELECT 'null_rate:NU_NOTA_REDACAO', count(*) FILTER (WHERE nota_redacao IS NULL) / count(*), 0.3 FROM exam_clean
    UNION ALL SELECT 'null_rate:NU_INSCRICAO', count(*) FILTER (WHERE NU_INSCRICAO IS NULL) / count(*), 0.0 FROM exam_clean
    UNION ALL SELECT 'null_rate:CO_MUNICIPIO_PROVA', count(*) FILTER (WHERE CO_MUNICIPIO_PROVA IS NULL) / count(*), 0.0 FROM exam_clean
),
dups AS (
    SELECT 'duplicate_keys:exam_results' AS "check",
           CAST((SELECT count(*) FROM (SELECT NU_INSCRICAO, ano FROM exam_results GROUP BY 1, 2 HAVING count(*) > 1)) AS DOUBLE) AS observed,
           0.0 AS "limit"
    UNION ALL
    SELECT 'duplicate_keys:school_census',
           CAST((SELECT count(*) FROM (SELECT CO_ENTIDADE, ano FROM school_census GROUP BY 1, 2 HAVING count(*) > 1)) AS DOUBLE),
           0.0
),
keys AS (SELECT DISTINCT CO_ENTIDADE, ano FROM school_census),
recon AS (
    SELECT 'reconcile:exam_results' AS "check",
           CAST((SELECT count(*) FROM exam_results)
                - ((SELECT count(*) FROM exam_results WHERE CO_ESCOLA IS NULL)
                   + (SELECT count(*) FROM exam_results e WHERE EXISTS (SELECT 1 FROM keys k WHERE k.CO_ENTIDADE = e.CO_ESCOLA AND k.ano = e.ano))
                   + (SELECT count(*) FROM exam_results e WHERE e.CO_ESCOLA IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.CO_ENTIDADE = e.CO_ESCOLA AND k.ano = e.ano))) AS DOUBLE) AS observed,
           0.0 AS "limit"
),
report AS (
    SELECT "check", CAST(observed AS DOUBLE) AS observed, CAST("limit" AS DOUBLE) AS "limit" FROM nulls
    UNION ALL SELECT * FROM dups UNION ALL SELECT * FROM recon
)
SELECT "check", observed, "limit", observed <= "limit" AS passed FROM report
