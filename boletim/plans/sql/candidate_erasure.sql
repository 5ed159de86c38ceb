-- shared
, asked AS (
    SELECT request_id, withdrawn_at IS NOT NULL AS withdrawn, nullif(regexp_replace(NU_INSCRICAO, '[^0-9]', '', 'g'), '') AS number
    FROM erasure_requests
),
concerned AS (
    SELECT a.request_id, x.ano, s.co_escola
    FROM asked a
    JOIN exam_clean x ON x.NU_INSCRICAO = a.number AND NOT a.withdrawn
    LEFT JOIN schools_idx s ON s.co_escola = x.CO_ESCOLA AND s.ano = x.ano AND s.codigo_municipio = x.exam_mun
),
found AS (
    SELECT request_id, count(*) AS rows_erased, list(DISTINCT ano ORDER BY ano) AS years,
           count(DISTINCT CASE WHEN co_escola IS NOT NULL THEN co_escola || ':' || ano END) AS schools_changed
    FROM concerned GROUP BY request_id
)
SELECT a.request_id, CASE WHEN a.withdrawn THEN 'withdrawn' WHEN f.request_id IS NOT NULL THEN 'erased' ELSE 'unknown' END AS status,
       CAST(coalesce(f.rows_erased, 0) AS BIGINT) AS rows_erased, coalesce(f.years, []) AS years,
       CAST(coalesce(f.schools_changed, 0) AS BIGINT) AS schools_changed
FROM asked a LEFT JOIN found f ON f.request_id = a.request_id
