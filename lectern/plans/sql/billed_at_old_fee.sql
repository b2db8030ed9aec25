WITH deal AS (SELECT DISTINCT * FROM contracts),
     covering AS (SELECT i.installment_id, own.student_id, i.contract_id, c.contract_id AS fee_contract_id, i.period, i.amount, c.monthly_fee AS fee,
                         row_number() OVER (PARTITION BY i.installment_id ORDER BY c.starts_on DESC, c.contract_id DESC) AS place
                  FROM (SELECT DISTINCT * FROM installments) i JOIN deal own USING (contract_id)
                  JOIN deal c ON c.student_id = own.student_id AND c.starts_on <= i.period AND (c.ends_on IS NULL OR c.ends_on >= i.period))
SELECT * EXCLUDE (place), amount - fee AS difference FROM covering WHERE place = 1 AND amount <> fee
