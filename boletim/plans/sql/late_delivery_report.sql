-- shared
, published AS (
    SELECT ano, greatest(min(e.ingested_at), any_value(c.updated_at)) AS first_publication
    FROM exam_results e JOIN (SELECT ano, min(updated_at) AS updated_at FROM school_census GROUP BY ano) c USING (ano)
    GROUP BY ano
),
marked AS (
    SELECT e.source_file, e.ano, e.ingested_at, p.first_publication, e.ingested_at > p.first_publication AS late, s.co_escola
    FROM exam_results e JOIN published p USING (ano)
    LEFT JOIN schools s ON s.co_escola = e.CO_ESCOLA AND s.ano = e.ano
     AND s.codigo_municipio = coalesce(e.CO_MUNICIPIO_INSCRICAO, e.CO_MUNICIPIO_PROVA)
)
SELECT source_file, ano, first_publication, count(*) AS total_rows, count(*) FILTER (late) AS late_rows,
       max(ingested_at) FILTER (late) AS last_arrival,
       count(DISTINCT co_escola) FILTER (late) AS schools_changed,
       coalesce(list_sort(list(DISTINCT co_escola) FILTER (late AND co_escola IS NOT NULL)), []) AS schools
FROM marked GROUP BY source_file, ano, first_publication HAVING count(*) FILTER (late) > 0
