SELECT 'people' AS table_name, 'cpf' AS column_name, CAST(min(cpf) AS VARCHAR) AS key_value, count(DISTINCT person_id) AS n_ids FROM people WHERE cpf IS NOT NULL GROUP BY lower(strip_accents(rtrim(cpf))) HAVING count(DISTINCT person_id) >= 2
UNION ALL
SELECT 'people' AS table_name, 'email' AS column_name, CAST(min(email) AS VARCHAR) AS key_value, count(DISTINCT person_id) AS n_ids FROM people WHERE email IS NOT NULL GROUP BY lower(strip_accents(rtrim(email))) HAVING count(DISTINCT person_id) >= 2
UNION ALL
SELECT 'students' AS table_name, 'person_id' AS column_name, CAST(min(person_id) AS VARCHAR) AS key_value, count(DISTINCT student_id) AS n_ids FROM students WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(DISTINCT student_id) >= 2
UNION ALL
SELECT 'students' AS table_name, 'student_no' AS column_name, CAST(min(student_no) AS VARCHAR) AS key_value, count(DISTINCT student_id) AS n_ids FROM students WHERE student_no IS NOT NULL GROUP BY lower(strip_accents(rtrim(student_no))) HAVING count(DISTINCT student_id) >= 2
UNION ALL
SELECT 'teachers' AS table_name, 'person_id' AS column_name, CAST(min(person_id) AS VARCHAR) AS key_value, count(DISTINCT teacher_id) AS n_ids FROM teachers WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(DISTINCT teacher_id) >= 2
UNION ALL
SELECT 'teachers' AS table_name, 'teacher_no' AS column_name, CAST(min(teacher_no) AS VARCHAR) AS key_value, count(DISTINCT teacher_id) AS n_ids FROM teachers WHERE teacher_no IS NOT NULL GROUP BY lower(strip_accents(rtrim(teacher_no))) HAVING count(DISTINCT teacher_id) >= 2
UNION ALL
SELECT 'courses' AS table_name, 'course_name' AS column_name, CAST(min(course_name) AS VARCHAR) AS key_value, count(DISTINCT course_id) AS n_ids FROM courses WHERE course_name IS NOT NULL GROUP BY lower(strip_accents(rtrim(course_name))) HAVING count(DISTINCT course_id) >= 2
