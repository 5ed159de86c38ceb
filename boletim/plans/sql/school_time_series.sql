-- shared
, latest AS (SELECT max(ano) AS ano FROM school_census),
busiest AS (
    SELECT co_escola FROM counting WHERE ano = (SELECT ano FROM latest)
    GROUP BY co_escola ORDER BY count(*) DESC, co_escola LIMIT 1
)
SELECT ano, avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao,
       CASE WHEN avg_mt IS NULL AND avg_cn IS NULL AND avg_ch IS NULL AND avg_lc IS NULL AND avg_redacao IS NULL THEN NULL
            ELSE (coalesce(avg_mt, 0) + coalesce(avg_cn, 0) + coalesce(avg_ch, 0) + coalesce(avg_lc, 0) + coalesce(avg_redacao, 0))
                 / ((avg_mt IS NOT NULL)::INT + (avg_cn IS NOT NULL)::INT + (avg_ch IS NOT NULL)::INT + (avg_lc IS NOT NULL)::INT + (avg_redacao IS NOT NULL)::INT) END AS nota_media,
       count_inscritos, infra_index, socio_index
FROM profile
WHERE co_escola = (SELECT co_escola FROM busiest) AND ano <= (SELECT ano FROM latest)
