SELECT c.contract_id, c.student_id, s.student_no, c.starts_on, c.monthly_fee
FROM (SELECT DISTINCT * FROM contracts WHERE ends_on IS NULL) c
JOIN (SELECT DISTINCT student_id, student_no FROM students) s ON c.student_id = s.student_id
