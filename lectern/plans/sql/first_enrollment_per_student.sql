SELECT student_id, min(enrolled_on) AS first_enrolled_on, max(enrolled_on) AS last_enrolled_on,
       count(DISTINCT subject_id) AS n_subjects
FROM enrollments WHERE student_id IS NOT NULL GROUP BY student_id
