WITH
exam_clean AS (
    SELECT
        e.*,
        coalesce(e.CO_MUNICIPIO_INSCRICAO, e.CO_MUNICIPIO_PROVA) AS exam_mun,
        CASE WHEN regexp_full_match(trim(e.NU_NOTA_MT), '[0-9]+([.][0-9]+)?') THEN CAST(trim(e.NU_NOTA_MT) AS DOUBLE) END AS nota_mt,
        CASE WHEN regexp_full_match(trim(e.NU_NOTA_CN), '[0-9]+([.][0-9]+)?') THEN CAST(trim(e.NU_NOTA_CN) AS DOUBLE) END AS nota_cn,
        CASE WHEN regexp_full_match(trim(e.NU_NOTA_CH), '[0-9]+([.][0-9]+)?') THEN CAST(trim(e.NU_NOTA_CH) AS DOUBLE) END AS nota_ch,
        CASE WHEN regexp_full_match(trim(e.NU_NOTA_LC), '[0-9]+([.][0-9]+)?') THEN CAST(trim(e.NU_NOTA_LC) AS DOUBLE) END AS nota_lc,
        CASE WHEN regexp_full_match(trim(e.NU_NOTA_REDACAO), '[0-9]+([.][0-9]+)?') THEN CAST(trim(e.NU_NOTA_REDACAO) AS DOUBLE) END AS nota_redacao,
        CASE WHEN regexp_full_match(trim(e.NU_IDADE), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.NU_IDADE) AS INTEGER) END AS idade,
        CASE WHEN regexp_full_match(trim(e.SOCIO_RENDA), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.SOCIO_RENDA) AS INTEGER) END AS renda_i,
        CASE WHEN regexp_full_match(trim(e.SOCIO_ESCOLARIDADE), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.SOCIO_ESCOLARIDADE) AS INTEGER) END AS escol_i
    FROM exam_results e
),
exam_socio AS (
    SELECT
        x.*,
        CASE WHEN x.renda_i BETWEEN 0 AND 16 THEN (x.renda_i - 0) / 16.0 END AS renda_s,
        CASE WHEN x.escol_i BETWEEN 0 AND 8 THEN (x.escol_i - 0) / 8.0 END AS escol_s
    FROM exam_clean x
),
exam_rows AS (
    SELECT
        s.*,
        CASE WHEN s.renda_s IS NOT NULL OR s.escol_s IS NOT NULL
             THEN (coalesce(s.renda_s, 0) + coalesce(s.escol_s, 0))
                  / ((CASE WHEN s.renda_s IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN s.escol_s IS NOT NULL THEN 1 ELSE 0 END))
        END AS socio_row
    FROM exam_socio s
),
census_ranked AS (
    SELECT
        c.*,
        row_number() OVER (
            PARTITION BY c.CO_ENTIDADE, c.ano
            ORDER BY c.updated_at DESC, c.LABORATORIO_CIENCIAS DESC NULLS LAST,
                     c.BIBLIOTECA DESC NULLS LAST, c.INTERNET DESC NULLS LAST
        ) AS release_rank
    FROM school_census c
),
census_current AS (
    SELECT * EXCLUDE (release_rank) FROM census_ranked WHERE release_rank = 1
),
schools AS (
    SELECT
        c.CO_ENTIDADE AS co_escola,
        c.ano,
        trim(c.NO_ENTIDADE) AS nome,
        c.CO_MUNICIPIO AS codigo_municipio,
        c.NO_MUNICIPIO AS nome_municipio,
        c.DIRETORIA AS diretoria,
        CASE c.TP_DEPENDENCIA WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual' WHEN '3' THEN 'municipal' WHEN '4' THEN 'privada' END AS rede,
        CAST(CASE WHEN c.LABORATORIO_CIENCIAS IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS has_lab,
        CAST(CASE WHEN c.BIBLIOTECA IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS has_library,
        CAST(CASE WHEN c.INTERNET IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS has_internet
    FROM census_current c
),
schools_idx AS (
    SELECT s.*, CAST(s.has_lab + s.has_library + s.has_internet AS INTEGER) AS infra_index FROM schools s
),
counting AS (
    SELECT
        x.nota_mt, x.nota_cn, x.nota_ch, x.nota_lc, x.nota_redacao, x.idade, x.socio_row,
        s.co_escola, s.ano, s.codigo_municipio, s.diretoria, s.rede,
        s.has_lab, s.has_library, s.has_internet, s.infra_index
    FROM exam_rows x
    JOIN schools_idx s
      ON x.CO_ESCOLA = s.co_escola AND x.ano = s.ano AND x.exam_mun = s.codigo_municipio
),
measures AS (
    SELECT
        co_escola, ano,
        avg(nota_mt) AS avg_mt, avg(nota_cn) AS avg_cn, avg(nota_ch) AS avg_ch,
        avg(nota_lc) AS avg_lc, avg(nota_redacao) AS avg_redacao,
        count(*) AS count_inscritos,
        avg(socio_row) AS socio_index,
        count(socio_row) AS students_with_index
    FROM counting
    GROUP BY co_escola, ano
),
profile AS (
    SELECT
        s.co_escola, s.ano, s.nome, s.codigo_municipio, s.nome_municipio, s.diretoria, s.rede,
        s.has_lab, s.has_library, s.has_internet, s.infra_index,
        m.avg_mt, m.avg_cn, m.avg_ch, m.avg_lc, m.avg_redacao,
        CAST(m.count_inscritos AS BIGINT) AS count_inscritos,
        m.socio_index
    FROM schools_idx s
    LEFT JOIN measures m ON s.co_escola = m.co_escola AND s.ano = m.ano
)
