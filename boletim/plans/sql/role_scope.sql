-- shared
SELECT co_escola, ano, codigo_municipio, diretoria FROM schools
WHERE diretoria IN (SELECT DIRETORIA FROM board_grants WHERE role IN ('board_norte', 'board_sul'))
