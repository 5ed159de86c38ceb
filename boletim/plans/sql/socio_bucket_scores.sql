-- shared
SELECT ano,
       CAST(CASE WHEN socio_index >= 0.8 THEN 0.8 WHEN socio_index >= 0.6 THEN 0.6 WHEN socio_index >= 0.4 THEN 0.4
                 WHEN socio_index >= 0.2 THEN 0.2 WHEN socio_index >= 0.0 THEN 0.0 END AS DOUBLE) AS bucket_start,
       CAST(count(*) AS BIGINT) AS schools,
       CAST(sum(coalesce(count_inscritos, 0)) AS BIGINT) AS candidates,
       avg(avg_mt) AS mean_avg_mt,
       avg(infra_index) AS mean_infra_index
FROM profile GROUP BY 1, 2
