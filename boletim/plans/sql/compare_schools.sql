-- shared
, chosen AS (
    SELECT co_escola, row_number() OVER (ORDER BY sum(count_inscritos) DESC, co_escola) AS slot
    FROM profile GROUP BY co_escola HAVING sum(count_inscritos) IS NOT NULL
    ORDER BY sum(count_inscritos) DESC, co_escola LIMIT 3
),
long AS (
    SELECT p.ano, c.slot, m.metric, m.value
    FROM profile p JOIN chosen c ON c.co_escola = p.co_escola,
    LATERAL (VALUES ('avg_mt', p.avg_mt), ('avg_cn', p.avg_cn), ('avg_ch', p.avg_ch), ('avg_lc', p.avg_lc),
                    ('avg_redacao', p.avg_redacao), ('count_inscritos', CAST(p.count_inscritos AS DOUBLE)),
                    ('infra_index', CAST(p.infra_index AS DOUBLE)), ('socio_index', p.socio_index)) AS m(metric, value)
)
SELECT ano, metric,
       max(CASE WHEN slot = 1 THEN value END) AS school_1,
       max(CASE WHEN slot = 2 THEN value END) AS school_2,
       max(CASE WHEN slot = 3 THEN value END) AS school_3
FROM long GROUP BY ano, metric
