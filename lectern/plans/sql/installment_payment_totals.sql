WITH i AS (SELECT DISTINCT * FROM installments WHERE installment_id IS NOT NULL),
     p AS (SELECT installment_id, count(*) AS n, sum(amount_paid) AS paid FROM (SELECT DISTINCT * FROM payments) x
           GROUP BY installment_id)
SELECT i.installment_id, i.amount, coalesce(p.n, 0) AS n_payments,
       coalesce(p.paid, 0)::DECIMAL(20,2) AS total_paid,
       (i.amount - coalesce(p.paid, 0)::DECIMAL(20,2))::DECIMAL(21,2) AS balance
FROM i LEFT JOIN p ON i.installment_id = p.installment_id
