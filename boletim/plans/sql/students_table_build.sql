-- shared
SELECT
    sha256('boletim-demo-salt' || NU_INSCRICAO) AS aluno_anon_id,
    ano,
    exam_mun AS codigo_municipio_inscricao,
    CO_ESCOLA,
    nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao,
    CASE WHEN regexp_full_match(trim(TP_SEXO), '[+-]?[0-9]{1,9}') THEN TRY_CAST(trim(TP_SEXO) AS INTEGER) END AS sexo,
    idade,
    renda_i AS socio_renda,
    escol_i AS socio_escolaridade,
    source_file,
    ingested_at
FROM exam_rows
