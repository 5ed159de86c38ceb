-- shared
SELECT ano, CAST(count(*) AS BIGINT) AS schools, stddev_samp(avg_mt) AS sd_between,
       min(avg_mt) AS min_mean, max(avg_mt) AS max_mean, max(avg_mt) - min(avg_mt) AS range_mean
FROM profile WHERE avg_mt IS NOT NULL GROUP BY ano
