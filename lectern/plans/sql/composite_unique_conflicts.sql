SELECT 'subjects' AS table_name, min(subject_name) || '/' || CAST(course_id AS VARCHAR) AS key_value, count(DISTINCT subject_id) AS n_ids FROM subjects WHERE subject_name IS NOT NULL AND course_id IS NOT NULL GROUP BY lower(strip_accents(rtrim(subject_name))), course_id HAVING count(DISTINCT subject_id) >= 2
UNION ALL
SELECT 'installments', CAST(contract_id AS VARCHAR) || '/' || strftime(period, '%Y-%m-%d'), count(DISTINCT installment_id) FROM installments WHERE contract_id IS NOT NULL AND period IS NOT NULL GROUP BY contract_id, period HAVING count(DISTINCT installment_id) >= 2
UNION ALL
SELECT 'grades', CAST(student_id AS VARCHAR) || '/' || CAST(subject_id AS VARCHAR), count(DISTINCT grade_id) FROM grades WHERE student_id IS NOT NULL AND subject_id IS NOT NULL GROUP BY student_id, subject_id HAVING count(DISTINCT grade_id) >= 2
