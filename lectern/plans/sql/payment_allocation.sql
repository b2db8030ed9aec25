WITH owner AS (SELECT DISTINCT contract_id, student_id FROM contracts WHERE student_id IS NOT NULL),
     bill AS (SELECT i.*, o.student_id FROM (SELECT DISTINCT * FROM installments) i JOIN owner o USING (contract_id)),
     debt AS (SELECT student_id, installment_id, amount,
                     sum(amount) OVER (PARTITION BY student_id ORDER BY due_on, installment_id) AS upto FROM bill WHERE amount > 0),
     fund AS (SELECT student_id, payment_id, amount_paid,
                     sum(amount_paid) OVER (PARTITION BY student_id ORDER BY paid_on, payment_id) AS upto
              FROM (SELECT DISTINCT * FROM payments) p JOIN (SELECT DISTINCT installment_id, student_id FROM bill) b USING (installment_id)
              WHERE amount_paid > 0)
SELECT student_id, payment_id, installment_id,
       (least(d.upto, f.upto) - greatest(d.upto - amount, f.upto - amount_paid))::DECIMAL(10,2) AS allocated
FROM debt d JOIN fund f USING (student_id)
WHERE least(d.upto, f.upto) > greatest(d.upto - amount, f.upto - amount_paid)
