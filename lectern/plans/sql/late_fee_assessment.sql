WITH paid AS (SELECT payment_id, installment_id, paid_on, due_on, amount, amount_paid,
                     sum(amount_paid) OVER (PARTITION BY installment_id ORDER BY paid_on, payment_id) - amount_paid AS earlier
              FROM (SELECT DISTINCT * FROM payments) p
              JOIN (SELECT DISTINCT * FROM installments) i USING (installment_id) WHERE amount_paid > 0 AND amount > 0),
     late AS (SELECT *, (paid_on - due_on)::INT AS days_late, least(amount_paid, greatest(amount - earlier, 0))::DECIMAL(10,2) AS principal
              FROM paid WHERE paid_on > due_on),
     fee AS (SELECT *, round(principal * 0.02::DECIMAL(3,2), 2) AS fine,
                    round(principal * (0.02::DECIMAL(7,5) + 0.00033::DECIMAL(7,5) * days_late), 2) AS fee_due, amount_paid - principal AS surplus FROM late)
SELECT payment_id, installment_id, days_late, principal, fine, fee_due - fine AS interest, fee_due, surplus, surplus - fee_due AS difference
FROM fee
