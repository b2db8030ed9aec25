WITH began AS (SELECT student_id, arg_min(course_id, (starts_on, admission_id)) AS first_course_id
               FROM admissions SEMI JOIN courses USING (course_id) WHERE starts_on IS NOT NULL GROUP BY 1),
     recent AS (SELECT DISTINCT student_id, subject_id FROM enrollments WHERE enrolled_on >= DATE '2025-01-01' AND enrolled_on < DATE '2026-01-01'),
     total AS (SELECT student_id, count(*) AS n_recent FROM recent GROUP BY 1),
     per_course AS (SELECT student_id, course_id AS recent_course_id, count(*) AS n_in_course
                    FROM recent JOIN subjects USING (subject_id) SEMI JOIN courses USING (course_id) GROUP BY 1, 2)
SELECT student_id, first_course_id, recent_course_id, n_recent::BIGINT AS n_recent, n_in_course
FROM per_course JOIN total USING (student_id) JOIN began USING (student_id)
WHERE 2 * n_in_course > n_recent AND recent_course_id <> first_course_id
