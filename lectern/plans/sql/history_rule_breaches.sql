SELECT student_id, count(*) AS n_open, min(contract_id) AS first_contract_id
FROM (SELECT DISTINCT * FROM contracts) c
WHERE ends_on IS NULL AND student_id IS NOT NULL
GROUP BY student_id HAVING count(*) >= 2
