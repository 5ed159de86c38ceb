-- shared
, base AS (
    SELECT * FROM profile
    WHERE avg_mt IS NOT NULL AND count_inscritos IS NOT NULL AND ano = (SELECT max(ano) FROM profile)
),
gains AS (
    SELECT avg(CASE WHEN has_lab = 1 THEN avg_mt END) - avg(CASE WHEN has_lab = 0 THEN avg_mt END) AS lab_gain,
           avg(CASE WHEN has_internet = 1 THEN avg_mt END) - avg(CASE WHEN has_internet = 0 THEN avg_mt END) AS internet_gain,
           avg(avg_mt) AS mean_mt
    FROM base
),
options AS (
    SELECT b.co_escola, b.nome, b.count_inscritos, 0 AS o, 'laboratory' AS action, CASE WHEN b.has_lab = 0 THEN g.lab_gain END AS gain FROM base b, gains g
    UNION ALL
    SELECT b.co_escola, b.nome, b.count_inscritos, 1, 'connectivity', CASE WHEN b.has_internet = 0 THEN g.internet_gain END FROM base b, gains g
    UNION ALL
    SELECT b.co_escola, b.nome, b.count_inscritos, 2, 'teacher_training', g.mean_mt - b.avg_mt FROM base b, gains g
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY co_escola ORDER BY gain DESC, o) AS r FROM options WHERE gain IS NOT NULL AND gain > 0
),
plan AS (
    SELECT co_escola, nome, action, gain AS gain_per_student, count_inscritos, gain * count_inscritos AS priority FROM best WHERE r = 1
)
SELECT CAST(row_number() OVER (ORDER BY priority DESC, co_escola) AS INTEGER) AS position, *
FROM plan ORDER BY priority DESC, co_escola LIMIT 5
