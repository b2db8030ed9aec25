WITH began AS (SELECT student_id, arg_min(course_id, (starts_on, admission_id)) AS course_id, min(year(starts_on) * 2 + (month(starts_on) > 6)::INT) AS half
               FROM admissions WHERE starts_on IS NOT NULL GROUP BY 1),
     term AS (SELECT DISTINCT e.student_id, b.course_id, b.half AS began, year(enrolled_on) * 2 + (month(enrolled_on) > 6)::INT - b.half + 1 AS term
              FROM enrollments e JOIN began b USING (student_id) WHERE enrolled_on < DATE '2026-01-01'),
     span AS (SELECT student_id, course_id, began, min(term) AS first_term, max(term) AS last_term FROM term WHERE term >= 1 GROUP BY ALL),
     risk AS (SELECT course_id, t AS term, count(*) AS n_at_risk, count(*) FILTER (t = last_term) AS n_left
              FROM span, range(1, 200) r(t) WHERE t BETWEEN first_term AND last_term AND t + began - 1 < 2025 * 2 + 1 GROUP BY 1, 2)
SELECT course_id, term::INT AS term, n_at_risk, n_left,
       product(1 - n_left / n_at_risk) OVER (PARTITION BY course_id ORDER BY term) AS share_enrolled
FROM risk JOIN courses USING (course_id) WHERE semesters IS NULL OR term < semesters
