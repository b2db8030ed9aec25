SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM people) x WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) >= 2
UNION ALL
SELECT 'courses' AS table_name, CAST(course_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM courses) x WHERE course_id IS NOT NULL GROUP BY course_id HAVING count(*) >= 2
UNION ALL
SELECT 'subjects' AS table_name, CAST(subject_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM subjects) x WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) >= 2
UNION ALL
SELECT 'students' AS table_name, CAST(student_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM students) x WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) >= 2
UNION ALL
SELECT 'teachers' AS table_name, CAST(teacher_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM teachers) x WHERE teacher_id IS NOT NULL GROUP BY teacher_id HAVING count(*) >= 2
UNION ALL
SELECT 'enrollments' AS table_name, CAST(student_id AS VARCHAR) || '/' || CAST(subject_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM enrollments) x WHERE student_id IS NOT NULL AND subject_id IS NOT NULL GROUP BY student_id, subject_id HAVING count(*) >= 2
UNION ALL
SELECT 'grades' AS table_name, CAST(grade_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM grades) x WHERE grade_id IS NOT NULL GROUP BY grade_id HAVING count(*) >= 2
UNION ALL
SELECT 'assignments' AS table_name, CAST(teacher_id AS VARCHAR) || '/' || CAST(subject_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM assignments) x WHERE teacher_id IS NOT NULL AND subject_id IS NOT NULL GROUP BY teacher_id, subject_id HAVING count(*) >= 2
UNION ALL
SELECT 'contracts' AS table_name, CAST(contract_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM contracts) x WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) >= 2
UNION ALL
SELECT 'installments' AS table_name, CAST(installment_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM installments) x WHERE installment_id IS NOT NULL GROUP BY installment_id HAVING count(*) >= 2
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM (SELECT DISTINCT * FROM payments) x WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) >= 2
