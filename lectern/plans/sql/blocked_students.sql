WITH o AS (SELECT c.student_id, count(*) AS n
           FROM (SELECT DISTINCT * FROM installments) i
           JOIN (SELECT DISTINCT contract_id, student_id FROM contracts) c ON i.contract_id = c.contract_id
           WHERE lower(strip_accents(rtrim(i.status))) = 'atrasado' GROUP BY c.student_id)
SELECT s.student_id, s.student_no, o.n AS n_overdue
FROM (SELECT DISTINCT student_id, student_no FROM students) s JOIN o ON s.student_id = o.student_id
