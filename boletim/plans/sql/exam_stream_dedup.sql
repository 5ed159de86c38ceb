SELECT DISTINCT * FROM exam_results
