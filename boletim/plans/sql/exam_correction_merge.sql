WITH
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, ano ORDER BY ingested_at DESC, source_file DESC) AS r FROM exam_results
),
deliveries AS (
    SELECT NU_INSCRICAO, ano, count(DISTINCT source_file) AS delivery_count FROM exam_results GROUP BY NU_INSCRICAO, ano
)
SELECT r.NU_INSCRICAO, r.ano, r.CO_MUNICIPIO_INSCRICAO, r.CO_MUNICIPIO_PROVA, r.NO_MUNICIPIO_PROVA, r.SG_UF_PROVA, r.TP_SEXO,
       r.NU_IDADE, r.TP_ST_CONCLUSAO, r.CO_ESCOLA, r.NU_NOTA_CN, r.NU_NOTA_CH, r.NU_NOTA_LC, r.NU_NOTA_MT, r.NU_NOTA_REDACAO,
       r.SOCIO_RENDA, r.SOCIO_ESCOLARIDADE, r.source_file, r.ingested_at, CAST(d.delivery_count AS BIGINT) AS delivery_count
FROM ranked r JOIN deliveries d ON d.NU_INSCRICAO = r.NU_INSCRICAO AND d.ano = r.ano
WHERE r.r = 1
