WITH c AS (SELECT DISTINCT * FROM contracts
           WHERE student_id IS NOT NULL AND starts_on IS NOT NULL AND (ends_on IS NULL OR ends_on >= starts_on))
SELECT a.student_id, a.contract_id AS contract_id_a, b.contract_id AS contract_id_b
FROM c a JOIN c b ON a.student_id = b.student_id AND a.contract_id < b.contract_id
WHERE a.starts_on <= coalesce(b.ends_on, DATE '9999-12-31') AND b.starts_on <= coalesce(a.ends_on, DATE '9999-12-31')
