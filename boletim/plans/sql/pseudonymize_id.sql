SELECT sha256('boletim-demo-salt' || NU_INSCRICAO) AS aluno_anon_id, ano, CO_ESCOLA FROM exam_results
