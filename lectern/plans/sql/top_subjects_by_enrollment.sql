WITH c AS (SELECT subject_id, count(DISTINCT student_id) AS n_students FROM enrollments
           WHERE subject_id IS NOT NULL AND student_id IS NOT NULL GROUP BY subject_id),
     r AS (SELECT *, row_number() OVER (ORDER BY n_students DESC, subject_id) AS rank FROM c)
SELECT r.rank::INTEGER AS rank, r.subject_id,
       (SELECT min(subject_name) FROM subjects s WHERE s.subject_id = r.subject_id) AS subject_name, r.n_students
FROM r WHERE r.rank <= 10
