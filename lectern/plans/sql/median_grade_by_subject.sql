WITH g AS (SELECT DISTINCT * FROM grades)
SELECT subject_id, count(*) AS n, median(final_grade::DOUBLE) AS median_grade
FROM g WHERE subject_id IS NOT NULL AND final_grade BETWEEN 0 AND 10
GROUP BY subject_id
