SELECT 'people' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE length(rtrim(name)) > 100) AS n_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'cpf' AS column_name, count(*) FILTER (WHERE length(rtrim(cpf)) > 11) AS n_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE length(rtrim(email)) > 100) AS n_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'phone' AS column_name, count(*) FILTER (WHERE length(rtrim(phone)) > 15) AS n_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'address' AS column_name, count(*) FILTER (WHERE length(rtrim(address)) > 200) AS n_rows FROM people
UNION ALL
SELECT 'courses' AS table_name, 'course_name' AS column_name, count(*) FILTER (WHERE length(rtrim(course_name)) > 100) AS n_rows FROM courses
UNION ALL
SELECT 'subjects' AS table_name, 'subject_name' AS column_name, count(*) FILTER (WHERE length(rtrim(subject_name)) > 60) AS n_rows FROM subjects
UNION ALL
SELECT 'students' AS table_name, 'student_no' AS column_name, count(*) FILTER (WHERE length(rtrim(student_no)) > 10) AS n_rows FROM students
UNION ALL
SELECT 'teachers' AS table_name, 'teacher_no' AS column_name, count(*) FILTER (WHERE length(rtrim(teacher_no)) > 10) AS n_rows FROM teachers
UNION ALL
SELECT 'teachers' AS table_name, 'qualification' AS column_name, count(*) FILTER (WHERE length(rtrim(qualification)) > 100) AS n_rows FROM teachers
