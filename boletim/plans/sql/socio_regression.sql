-- shared
, pts AS (
    SELECT co_escola, ano, socio_index, avg_mt AS score FROM profile WHERE socio_index IS NOT NULL AND avg_mt IS NOT NULL
),
line AS (
    SELECT ano, max(socio_index) - min(socio_index) > 1e-12 AS x_varies, max(score) - min(score) > 1e-9 AS y_varies,
           var_samp(socio_index) AS vx, var_samp(score) AS vy,
           covar_samp(socio_index, score) AS cxy, avg(socio_index) AS mx, avg(score) AS my
    FROM pts GROUP BY ano
),
fit AS (
    SELECT ano,
           CASE WHEN x_varies THEN cxy / vx END AS slope,
           CASE WHEN x_varies THEN my - (cxy / vx) * mx END AS intercept,
           CASE WHEN x_varies AND y_varies THEN cxy * cxy / (vx * vy) END AS r2
    FROM line
)
SELECT p.co_escola, p.ano, p.socio_index, p.score, f.slope, f.intercept, f.r2,
       f.intercept + f.slope * p.socio_index AS fitted,
       p.score - (f.intercept + f.slope * p.socio_index) AS residual
FROM pts p JOIN fit f ON f.ano = p.ano
