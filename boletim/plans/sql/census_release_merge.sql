WITH
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY CO_ENTIDADE, ano
        ORDER BY updated_at DESC, LABORATORIO_CIENCIAS DESC NULLS LAST, BIBLIOTECA DESC NULLS LAST, INTERNET DESC NULLS LAST
    ) AS r
    FROM school_census
),
versions AS (
    SELECT CO_ENTIDADE, ano, count(*) AS release_count FROM (SELECT DISTINCT * FROM school_census) GROUP BY CO_ENTIDADE, ano
)
SELECT r.CO_ENTIDADE, r.ano, r.NO_ENTIDADE, r.CO_MUNICIPIO, r.NO_MUNICIPIO, r.SG_UF, r.DIRETORIA, r.NU_CEP, r.TP_DEPENDENCIA,
       r.LABORATORIO_CIENCIAS, r.BIBLIOTECA, r.INTERNET, r.QT_MATRICULAS, r.updated_at, CAST(v.release_count AS BIGINT) AS release_count
FROM ranked r JOIN versions v ON v.CO_ENTIDADE = r.CO_ENTIDADE AND v.ano = r.ano
WHERE r.r = 1
