SELECT p.person_id, p.name, p.created_at
FROM people p
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.person_id = p.person_id)
  AND NOT EXISTS (SELECT 1 FROM teachers t WHERE t.person_id = p.person_id)
