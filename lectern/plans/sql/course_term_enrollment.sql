WITH e AS (SELECT d.*, s.course_id, year(d.enrolled_on)::INTEGER AS year,
                  CASE WHEN month(d.enrolled_on) <= 6 THEN 1 ELSE 2 END AS half
           FROM (SELECT DISTINCT * FROM enrollments) d JOIN subjects s ON d.subject_id = s.subject_id
           WHERE d.enrolled_on IS NOT NULL)
SELECT course_id, year, half, count(DISTINCT student_id) AS n_students, count(*) AS n_enrollments,
       (count(*) FILTER (WHERE lower(strip_accents(rtrim(status))) = 'cancelada'))::DOUBLE / count(*) AS cancelled_share
FROM e GROUP BY course_id, year, half
