SELECT DISTINCT s.subject_id, s.subject_name, s.course_id FROM subjects s
WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.subject_id = s.subject_id)
