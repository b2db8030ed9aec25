SELECT DISTINCT s.student_id, s.student_no, s.status, s.admitted_on FROM students s
WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id)
