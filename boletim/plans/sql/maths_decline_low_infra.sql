-- shared
, sigma AS (SELECT ano + 1 AS ano, stddev_samp(avg_mt) AS sigma FROM profile WHERE avg_mt IS NOT NULL GROUP BY ano),
ch AS (
    SELECT c.co_escola, c.ano, c.infra_index, c.avg_mt, p.avg_mt AS prev_avg_mt, (c.avg_mt - p.avg_mt) / s.sigma AS change_sigma
    FROM profile c
    JOIN profile p ON p.co_escola = c.co_escola AND p.ano = c.ano - 1 AND p.avg_mt IS NOT NULL
    JOIN sigma s ON s.ano = c.ano AND s.sigma IS NOT NULL AND s.sigma > 0
    WHERE c.infra_index <= 1 AND c.avg_mt IS NOT NULL
)
SELECT * FROM ch WHERE change_sigma <= -0.8
