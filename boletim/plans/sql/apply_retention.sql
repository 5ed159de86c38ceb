SELECT sha256('boletim-demo-salt' || NU_INSCRICAO) AS aluno_anon_id, ano, CO_ESCOLA, source_file, ingested_at
FROM exam_results WHERE ano > 2023 - 5
