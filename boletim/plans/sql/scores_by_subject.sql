-- shared
SELECT NU_INSCRICAO, ano, CO_ESCOLA, 'mt' AS subject, nota_mt AS score FROM exam_rows
UNION ALL SELECT NU_INSCRICAO, ano, CO_ESCOLA, 'cn', nota_cn FROM exam_rows
UNION ALL SELECT NU_INSCRICAO, ano, CO_ESCOLA, 'ch', nota_ch FROM exam_rows
UNION ALL SELECT NU_INSCRICAO, ano, CO_ESCOLA, 'lc', nota_lc FROM exam_rows
UNION ALL SELECT NU_INSCRICAO, ano, CO_ESCOLA, 'redacao', nota_redacao FROM exam_rows
