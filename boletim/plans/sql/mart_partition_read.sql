WITH
exam_agg AS (
    SELECT
        CO_ESCOLA,
        ano,
        coalesce(CO_MUNICIPIO_INSCRICAO, CO_MUNICIPIO_PROVA) AS exam_mun,
        avg(CASE WHEN regexp_full_match(trim(NU_NOTA_MT), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_MT) AS DOUBLE) END) AS avg_mt,
        avg(CASE WHEN regexp_full_match(trim(NU_NOTA_CN), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_CN) AS DOUBLE) END) AS avg_cn,
        avg(CASE WHEN regexp_full_match(trim(NU_NOTA_CH), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_CH) AS DOUBLE) END) AS avg_ch,
        avg(CASE WHEN regexp_full_match(trim(NU_NOTA_LC), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_LC) AS DOUBLE) END) AS avg_lc,
        avg(CASE WHEN regexp_full_match(trim(NU_NOTA_REDACAO), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_REDACAO) AS DOUBLE) END) AS avg_redacao,
        count(*) AS count_inscritos
    FROM exam_results
    GROUP BY 1, 2, 3
),
census_flags AS (
    SELECT
        CO_ENTIDADE AS CO_ESCOLA,
        CO_MUNICIPIO AS codigo_municipio,
        ano,
        CAST(CASE WHEN LABORATORIO_CIENCIAS IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS has_lab,
        CAST(CASE WHEN BIBLIOTECA IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS has_library,
        CAST(CASE WHEN INTERNET IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS has_internet
    FROM school_census
)
SELECT * FROM (
SELECT
    c.CO_ESCOLA, c.codigo_municipio, c.ano, c.has_lab, c.has_library, c.has_internet,
    a.avg_mt, a.avg_cn, a.avg_ch, a.avg_lc, a.avg_redacao,
    CAST(a.count_inscritos AS BIGINT) AS count_inscritos,
    CAST(c.has_lab + c.has_library + c.has_internet AS INTEGER) AS infra_index
FROM census_flags c
LEFT JOIN exam_agg a
  ON a.CO_ESCOLA = c.CO_ESCOLA AND a.ano = c.ano AND a.exam_mun = c.codigo_municipio
) m
WHERE m.ano IN (SELECT DISTINCT ano FROM school_census ORDER BY ano DESC LIMIT 2)
  AND m.codigo_municipio IN (
      SELECT DISTINCT CO_MUNICIPIO FROM school_census
      WHERE DIRETORIA = (SELECT min(DIRETORIA) FROM school_census WHERE DIRETORIA IS NOT NULL)
  )
