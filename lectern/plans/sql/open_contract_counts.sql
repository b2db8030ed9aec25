WITH ids AS (SELECT DISTINCT student_id FROM students WHERE student_id IS NOT NULL),
     o AS (SELECT student_id, count(*) AS n FROM (SELECT DISTINCT * FROM contracts) c
           WHERE ends_on IS NULL GROUP BY student_id)
SELECT ids.student_id, coalesce(o.n, 0) AS n_open FROM ids LEFT JOIN o ON ids.student_id = o.student_id
