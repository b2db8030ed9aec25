WITH c AS (SELECT DISTINCT contract_id, student_id FROM contracts WHERE student_id IS NOT NULL),
     i AS (SELECT DISTINCT installment_id, contract_id, amount FROM (SELECT DISTINCT * FROM installments) x),
     si AS (SELECT c.student_id, i.installment_id, i.amount FROM i JOIN c ON i.contract_id = c.contract_id),
     b AS (SELECT student_id, sum(amount) AS billed FROM si GROUP BY student_id),
     p AS (SELECT installment_id, sum(amount_paid) AS paid FROM (SELECT DISTINCT * FROM payments) x
           GROUP BY installment_id),
     r AS (SELECT s.student_id, sum(p.paid) AS paid
           FROM (SELECT DISTINCT student_id, installment_id FROM si) s JOIN p ON s.installment_id = p.installment_id
           GROUP BY s.student_id)
SELECT b.student_id, b.billed::DECIMAL(20,2) AS total_billed, coalesce(r.paid, 0)::DECIMAL(20,2) AS total_paid,
       (b.billed - coalesce(r.paid, 0))::DECIMAL(21,2) AS balance
FROM b LEFT JOIN r ON b.student_id = r.student_id
