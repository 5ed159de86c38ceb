-- shared
SELECT co_escola, nome, codigo_municipio, diretoria, avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao, infra_index, socio_index, count_inscritos
FROM profile
WHERE ano = (SELECT max(ano) FROM school_census)
  AND diretoria IN (SELECT DIRETORIA FROM board_grants WHERE role IN ('board_norte', 'board_sul'))
