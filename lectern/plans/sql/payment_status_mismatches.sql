WITH i AS (SELECT DISTINCT * FROM installments WHERE amount IS NOT NULL),
     p AS (SELECT installment_id, sum(amount_paid) AS paid FROM (SELECT DISTINCT * FROM payments) x
           GROUP BY installment_id),
     j AS (SELECT i.installment_id, i.status, i.amount, coalesce(p.paid, 0)::DECIMAL(20,2) AS total_paid,
                  coalesce(lower(strip_accents(rtrim(i.status))) = 'pago', false) AS is_paid
           FROM i LEFT JOIN p ON i.installment_id = p.installment_id)
SELECT installment_id, status, amount, total_paid,
       CASE WHEN is_paid AND total_paid < amount THEN 'paid_without_funds'
            WHEN NOT is_paid AND total_paid >= amount THEN 'funds_without_paid' END AS mismatch
FROM j WHERE (is_paid AND total_paid < amount) OR (NOT is_paid AND total_paid >= amount)
