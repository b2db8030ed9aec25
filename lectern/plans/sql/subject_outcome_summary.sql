WITH g AS (SELECT DISTINCT * FROM grades)
SELECT subject_id, count(*) AS n_graded,
       count(*) FILTER (WHERE final_grade >= 6 AND absences <= 15) AS n_passed,
       sum(final_grade)::DOUBLE / count(final_grade) AS avg_grade, max(absences) AS max_absences
FROM g WHERE subject_id IS NOT NULL GROUP BY subject_id
