-- shared
, candidate_years AS (
    SELECT *, NU_NOTA_CH IS NOT NULL OR NU_NOTA_LC IS NOT NULL OR NU_NOTA_REDACAO IS NOT NULL AS on_day1,
           NU_NOTA_CN IS NOT NULL OR NU_NOTA_MT IS NOT NULL AS on_day2
    FROM exam_results
    QUALIFY row_number() OVER (PARTITION BY NU_INSCRICAO, ano ORDER BY ingested_at DESC, source_file DESC) = 1
),
days AS (
    SELECT s.CO_ENTIDADE AS co_escola, s.ano,
           any_value(CASE WHEN regexp_full_match(trim(s.QT_MATRICULAS), '[0-9]+') THEN CAST(trim(s.QT_MATRICULAS) AS BIGINT) END) AS enrolled,
           count(c.NU_INSCRICAO) AS candidates,
           count(*) FILTER (c.on_day1) AS day1,
           count(*) FILTER (c.on_day2) AS day2,
           count(*) FILTER (c.on_day1 AND c.on_day2) AS both_days
    FROM census_current s
    LEFT JOIN candidate_years c
      ON c.CO_ESCOLA = s.CO_ENTIDADE AND c.ano = s.ano
     AND coalesce(c.CO_MUNICIPIO_INSCRICAO, c.CO_MUNICIPIO_PROVA) = s.CO_MUNICIPIO
    GROUP BY s.CO_ENTIDADE, s.ano
)
SELECT *, both_days / nullif(candidates, 0) AS attendance, candidates / nullif(enrolled, 0) AS participation FROM days
