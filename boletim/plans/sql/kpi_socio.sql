-- shared
SELECT ano, CAST(count(*) AS BIGINT) AS schools, avg(socio_index) AS mean_socio, stddev_samp(socio_index) AS sd_socio
FROM profile WHERE socio_index IS NOT NULL GROUP BY ano
