WITH ids AS (SELECT DISTINCT student_id FROM students WHERE student_id IS NOT NULL),
     o AS (SELECT c.student_id, count(*) AS n
           FROM (SELECT DISTINCT * FROM installments) i
           JOIN (SELECT DISTINCT contract_id, student_id FROM contracts) c ON i.contract_id = c.contract_id
           WHERE lower(strip_accents(rtrim(i.status))) = 'atrasado' GROUP BY c.student_id)
SELECT ids.student_id, coalesce(o.n, 0) AS n_overdue FROM ids LEFT JOIN o ON ids.student_id = o.student_id
