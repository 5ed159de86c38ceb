-- shared
, scored AS (SELECT ano, co_escola, nome, avg_mt AS score FROM profile WHERE avg_mt IS NOT NULL),
ranked AS (
    SELECT ano, 'top' AS list, CAST(row_number() OVER (PARTITION BY ano ORDER BY score DESC, co_escola) AS INTEGER) AS position, co_escola, nome, score FROM scored
    UNION ALL
    SELECT ano, 'bottom', CAST(row_number() OVER (PARTITION BY ano ORDER BY score ASC, co_escola) AS INTEGER), co_escola, nome, score FROM scored
)
SELECT * FROM ranked WHERE position <= 10
