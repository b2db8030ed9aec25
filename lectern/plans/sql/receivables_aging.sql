WITH owner AS (SELECT DISTINCT contract_id, student_id FROM contracts WHERE student_id IS NOT NULL),
     paid AS (SELECT installment_id, sum(amount_paid) AS paid FROM (SELECT DISTINCT * FROM payments) p
              WHERE paid_on <= DATE '2026-01-01' GROUP BY installment_id),
     due AS (SELECT DISTINCT installment_id, contract_id, due_on, amount FROM (SELECT DISTINCT * FROM installments) i
             WHERE amount IS NOT NULL AND due_on < DATE '2026-01-01'),
     left_ AS (SELECT d.*, (d.amount - coalesce(p.paid, 0))::DECIMAL(20,2) AS outstanding,
                      DATE '2026-01-01' - d.due_on AS age
               FROM due d LEFT JOIN paid p ON d.installment_id = p.installment_id)
SELECT o.student_id,
       CASE WHEN age BETWEEN 1 AND 30 THEN '1-30' WHEN age BETWEEN 31 AND 60 THEN '31-60'
            WHEN age BETWEEN 61 AND 90 THEN '61-90' ELSE '91+' END AS bucket,
       count(*) AS n_installments, sum(outstanding)::DECIMAL(20,2) AS outstanding
FROM left_ l JOIN owner o ON l.contract_id = o.contract_id
WHERE outstanding > 0
GROUP BY 1, 2
