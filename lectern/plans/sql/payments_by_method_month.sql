WITH p AS (SELECT DISTINCT * FROM payments WHERE paid_on IS NOT NULL)
SELECT date_trunc('month', paid_on)::DATE AS month,
       CASE WHEN method IS NULL THEN NULL
            WHEN lower(strip_accents(rtrim(method))) IN ('dinheiro', 'cartao', 'boleto', 'pix') THEN lower(strip_accents(rtrim(method)))
            ELSE 'other' END AS method,
       count(*) AS n_payments, coalesce(sum(amount_paid), 0)::DECIMAL(20,2) AS total_paid
FROM p GROUP BY 1, 2
