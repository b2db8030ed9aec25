WITH g AS (SELECT DISTINCT * FROM grades)
SELECT sb.course_id, least(floor(g.final_grade)::INTEGER, 9) AS bucket, count(*) AS n
FROM g JOIN subjects sb ON g.subject_id = sb.subject_id
WHERE g.final_grade BETWEEN 0 AND 10
GROUP BY 1, 2
