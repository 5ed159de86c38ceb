-- shared
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY NU_INSCRICAO, ano ORDER BY ingested_at DESC, source_file DESC) AS r FROM exam_rows
),
hashed AS (
    SELECT ano, sha256('boletim-demo-salt' || NU_INSCRICAO) AS aluno_anon_id, CO_ESCOLA,
           nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao
    FROM latest WHERE r = 1
),
ranked AS (
    SELECT ano, CAST(row_number() OVER (PARTITION BY ano ORDER BY aluno_anon_id) AS INTEGER) AS sample_rank, aluno_anon_id,
           CO_ESCOLA, nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao
    FROM hashed
)
SELECT * FROM ranked WHERE sample_rank <= 100
