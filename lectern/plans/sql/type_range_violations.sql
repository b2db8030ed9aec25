SELECT 'people' AS table_name, 'birth_date' AS column_name, count(*) FILTER (WHERE birth_date IS NOT NULL AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL)) AS n_rows FROM people
UNION ALL
SELECT 'courses', 'semesters', count(*) FILTER (WHERE semesters < -128 OR semesters > 127) FROM courses
UNION ALL
SELECT 'subjects', 'hours', count(*) FILTER (WHERE hours < -128 OR hours > 127) FROM subjects
UNION ALL
SELECT 'grades', 'absences', count(*) FILTER (WHERE absences < 0 OR absences > 255) FROM grades
UNION ALL
SELECT 'assignments', 'hours', count(*) FILTER (WHERE hours < 0 OR hours > 255) FROM assignments
