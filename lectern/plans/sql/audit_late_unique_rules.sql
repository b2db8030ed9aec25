SELECT 'course_name' AS rule, count(*) AS n_groups, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) = 0 AS adoptable FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM courses) x WHERE course_name IS NOT NULL GROUP BY lower(strip_accents(rtrim(course_name))) HAVING count(*) >= 2) g
UNION ALL
SELECT 'subject_name_course' AS rule, count(*) AS n_groups, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) = 0 AS adoptable FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM subjects) x WHERE subject_name IS NOT NULL AND course_id IS NOT NULL GROUP BY lower(strip_accents(rtrim(subject_name))), course_id HAVING count(*) >= 2) g
UNION ALL
SELECT 'grade_per_enrollment' AS rule, count(*) AS n_groups, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) = 0 AS adoptable FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM grades) x WHERE student_id IS NOT NULL AND subject_id IS NOT NULL GROUP BY student_id, subject_id HAVING count(*) >= 2) g
