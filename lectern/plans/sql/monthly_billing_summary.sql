WITH i AS (SELECT DISTINCT * FROM installments WHERE period IS NOT NULL)
SELECT date_trunc('month', period)::DATE AS month, count(*) AS n_installments,
       sum(amount)::DECIMAL(20,2) AS amount_billed,
       count(*) FILTER (WHERE lower(strip_accents(rtrim(status))) = 'pago') AS n_paid,
       count(*) FILTER (WHERE lower(strip_accents(rtrim(status))) = 'atrasado') AS n_overdue,
       count(*) FILTER (WHERE lower(strip_accents(rtrim(status))) = 'pendente') AS n_pending,
       count(*) FILTER (WHERE status IS NULL OR lower(strip_accents(rtrim(status))) NOT IN ('pago', 'atrasado', 'pendente')) AS n_other
FROM i GROUP BY 1
