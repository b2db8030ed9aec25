SELECT g.grade_id, g.student_id, g.subject_id FROM (SELECT DISTINCT * FROM grades) g
WHERE g.student_id IS NOT NULL AND g.subject_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = g.student_id AND e.subject_id = g.subject_id)
