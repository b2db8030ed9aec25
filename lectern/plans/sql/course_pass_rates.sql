WITH g AS (SELECT DISTINCT * FROM grades)
SELECT c.course_id, c.course_name, count(*) AS n_graded,
       count(*) FILTER (WHERE g.final_grade >= 6 AND g.absences <= 15) AS n_passed,
       (count(*) FILTER (WHERE g.final_grade >= 6 AND g.absences <= 15))::DOUBLE / count(*) AS pass_rate
FROM g JOIN subjects sb ON g.subject_id = sb.subject_id JOIN courses c ON sb.course_id = c.course_id
GROUP BY c.course_id, c.course_name
