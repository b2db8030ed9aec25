WITH p AS (SELECT DISTINCT * FROM payments WHERE paid_on IS NOT NULL),
     i AS (SELECT DISTINCT * FROM installments WHERE due_on IS NOT NULL)
SELECT date_trunc('month', i.due_on)::DATE AS month, count(*) AS n_payments,
       count(*) FILTER (WHERE p.paid_on > i.due_on) AS n_late,
       avg(CASE WHEN p.paid_on > i.due_on THEN (p.paid_on - i.due_on)::DOUBLE END) AS avg_days_late
FROM p JOIN i ON p.installment_id = i.installment_id
GROUP BY 1
