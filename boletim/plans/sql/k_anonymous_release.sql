-- shared
, latest AS (
    SELECT * FROM exam_clean
    QUALIFY row_number() OVER (PARTITION BY NU_INSCRICAO, ano ORDER BY ingested_at DESC, source_file DESC) = 1
),
round1 AS (SELECT *, count(*) OVER (PARTITION BY ano, CO_ESCOLA, TP_SEXO, NU_IDADE) AS n1 FROM latest),
round2 AS (SELECT *, count(*) FILTER (n1 < 5) OVER (PARTITION BY ano, CO_ESCOLA, TP_SEXO) AS n2 FROM round1),
round3 AS (SELECT *, count(*) FILTER (n1 < 5 AND n2 < 5) OVER (PARTITION BY ano, CO_ESCOLA) AS n3 FROM round2),
round4 AS (SELECT *, count(*) FILTER (n1 < 5 AND n2 < 5 AND n3 < 5) OVER (PARTITION BY ano) AS n4 FROM round3),
placed AS (
    SELECT *, CASE WHEN n1 >= 5 THEN 1 WHEN n2 >= 5 THEN 2 WHEN n3 >= 5 THEN 3 WHEN n4 >= 5 THEN 4 END AS level FROM round4
)
SELECT ano, CAST(level AS INTEGER) AS level,
       CASE WHEN level <= 3 THEN CO_ESCOLA END AS co_escola,
       CASE WHEN level <= 2 THEN TP_SEXO END AS sexo,
       CASE WHEN level = 1 THEN NU_IDADE END AS idade,
       nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao
FROM placed WHERE level IS NOT NULL
