-- shared
SELECT co_escola, ano, socio_index, CAST(students_with_index AS BIGINT) AS students_with_index FROM measures
