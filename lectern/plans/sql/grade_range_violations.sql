SELECT grade_id, student_id, subject_id, final_grade FROM (SELECT DISTINCT * FROM grades) g
WHERE final_grade IS NOT NULL AND (final_grade < 0 OR final_grade > 10)
