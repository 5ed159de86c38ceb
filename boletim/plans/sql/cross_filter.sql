-- shared
, best AS (
    SELECT DISTINCT co_escola FROM (
        SELECT co_escola, row_number() OVER (PARTITION BY ano ORDER BY avg_mt DESC, co_escola) AS r
        FROM profile WHERE avg_mt IS NOT NULL
    ) WHERE r = 1
)
SELECT co_escola, ano, nome, avg_mt, count_inscritos, infra_index, socio_index
FROM profile WHERE co_escola IN (SELECT co_escola FROM best)
