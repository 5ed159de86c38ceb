WITH
x AS (
    SELECT ano, CO_ESCOLA, coalesce(CO_MUNICIPIO_INSCRICAO, CO_MUNICIPIO_PROVA) AS mun FROM exam_results
),
cls AS (
    SELECT x.ano,
           CASE
               WHEN x.CO_ESCOLA IS NULL THEN 'no_school'
               WHEN NOT EXISTS (SELECT 1 FROM school_census c WHERE c.CO_ENTIDADE = x.CO_ESCOLA AND c.ano = x.ano) THEN 'unknown_school'
               WHEN NOT EXISTS (SELECT 1 FROM school_census c WHERE c.CO_ENTIDADE = x.CO_ESCOLA AND c.ano = x.ano AND c.CO_MUNICIPIO = x.mun) THEN 'other_municipality'
               ELSE 'matched'
           END AS k
    FROM x
)
SELECT ano,
       CAST(count(*) AS BIGINT) AS exam_rows,
       CAST(count(*) FILTER (WHERE k = 'matched') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE k = 'no_school') AS BIGINT) AS no_school,
       CAST(count(*) FILTER (WHERE k = 'unknown_school') AS BIGINT) AS unknown_school,
       CAST(count(*) FILTER (WHERE k = 'other_municipality') AS BIGINT) AS other_municipality
FROM cls GROUP BY ano
