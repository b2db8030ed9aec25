SELECT 'subjects' AS table_name, 'course_id' AS column_name, count(*) AS n_rows FROM subjects x WHERE x.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses y WHERE y.course_id = x.course_id)
UNION ALL
SELECT 'students' AS table_name, 'person_id' AS column_name, count(*) AS n_rows FROM students x WHERE x.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM people y WHERE y.person_id = x.person_id)
UNION ALL
SELECT 'teachers' AS table_name, 'person_id' AS column_name, count(*) AS n_rows FROM teachers x WHERE x.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM people y WHERE y.person_id = x.person_id)
UNION ALL
SELECT 'enrollments' AS table_name, 'student_id' AS column_name, count(*) AS n_rows FROM enrollments x WHERE x.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students y WHERE y.student_id = x.student_id)
UNION ALL
SELECT 'enrollments' AS table_name, 'subject_id' AS column_name, count(*) AS n_rows FROM enrollments x WHERE x.subject_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subjects y WHERE y.subject_id = x.subject_id)
UNION ALL
SELECT 'assignments' AS table_name, 'teacher_id' AS column_name, count(*) AS n_rows FROM assignments x WHERE x.teacher_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teachers y WHERE y.teacher_id = x.teacher_id)
UNION ALL
SELECT 'assignments' AS table_name, 'subject_id' AS column_name, count(*) AS n_rows FROM assignments x WHERE x.subject_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subjects y WHERE y.subject_id = x.subject_id)
UNION ALL
SELECT 'contracts' AS table_name, 'student_id' AS column_name, count(*) AS n_rows FROM contracts x WHERE x.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students y WHERE y.student_id = x.student_id)
UNION ALL
SELECT 'installments' AS table_name, 'contract_id' AS column_name, count(*) AS n_rows FROM installments x WHERE x.contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts y WHERE y.contract_id = x.contract_id)
UNION ALL
SELECT 'payments' AS table_name, 'installment_id' AS column_name, count(*) AS n_rows FROM payments x WHERE x.installment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM installments y WHERE y.installment_id = x.installment_id)
