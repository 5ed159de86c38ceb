SELECT
    coalesce(CO_MUNICIPIO_INSCRICAO, CO_MUNICIPIO_PROVA) AS codigo_municipio_inscricao,
    NU_INSCRICAO,
    CO_ESCOLA,
    CASE WHEN regexp_full_match(trim(NU_NOTA_MT), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_MT) AS DOUBLE) END AS nota_mt,
    CASE WHEN regexp_full_match(trim(NU_NOTA_CN), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_CN) AS DOUBLE) END AS nota_cn,
    CASE WHEN regexp_full_match(trim(NU_NOTA_CH), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_CH) AS DOUBLE) END AS nota_ch,
    CASE WHEN regexp_full_match(trim(NU_NOTA_LC), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_LC) AS DOUBLE) END AS nota_lc,
    CASE WHEN regexp_full_match(trim(NU_NOTA_REDACAO), '[0-9]+([.][0-9]+)?') THEN CAST(trim(NU_NOTA_REDACAO) AS DOUBLE) END AS nota_redacao,
    TP_SEXO,
    NU_IDADE,
    ano
FROM exam_results
