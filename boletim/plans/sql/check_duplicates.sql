WITH
e AS (
    SELECT NU_INSCRICAO AS code, ano, count(*) AS occurrences FROM exam_results GROUP BY 1, 2 HAVING count(*) > 1
),
ev AS (
    SELECT NU_INSCRICAO AS code, ano, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM exam_results) GROUP BY 1, 2
),
c AS (
    SELECT CO_ENTIDADE AS code, ano, count(*) AS occurrences FROM school_census GROUP BY 1, 2 HAVING count(*) > 1
),
cv AS (
    SELECT CO_ENTIDADE AS code, ano, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM school_census) GROUP BY 1, 2
)
SELECT 'exam_results' AS table_name, e.code, e.ano, CAST(e.occurrences AS BIGINT) AS occurrences, CAST(ev.distinct_rows AS BIGINT) AS distinct_rows
FROM e JOIN ev ON ev.code = e.code AND ev.ano = e.ano
UNION ALL
SELECT 'school_census', c.code, c.ano, CAST(c.occurrences AS BIGINT), CAST(cv.distinct_rows AS BIGINT)
FROM c JOIN cv ON cv.code = c.code AND cv.ano = c.ano
