SELECT 'students' AS table_name, 'status' AS column_name, status AS value, count(*) AS n_rows FROM students WHERE status IS NOT NULL AND lower(strip_accents(rtrim(status))) NOT IN ('ativo', 'inativo', 'trancado') GROUP BY status
UNION ALL
SELECT 'enrollments' AS table_name, 'status' AS column_name, status AS value, count(*) AS n_rows FROM enrollments WHERE status IS NOT NULL AND lower(strip_accents(rtrim(status))) NOT IN ('ativa', 'cancelada', 'concluida') GROUP BY status
UNION ALL
SELECT 'assignments' AS table_name, 'kind' AS column_name, kind AS value, count(*) AS n_rows FROM assignments WHERE kind IS NOT NULL AND lower(strip_accents(rtrim(kind))) NOT IN ('titular', 'auxiliar', 'convidado') GROUP BY kind
UNION ALL
SELECT 'installments' AS table_name, 'status' AS column_name, status AS value, count(*) AS n_rows FROM installments WHERE status IS NOT NULL AND lower(strip_accents(rtrim(status))) NOT IN ('pendente', 'pago', 'atrasado') GROUP BY status
UNION ALL
SELECT 'payments' AS table_name, 'method' AS column_name, method AS value, count(*) AS n_rows FROM payments WHERE method IS NOT NULL AND lower(strip_accents(rtrim(method))) NOT IN ('dinheiro', 'cartao', 'boleto', 'pix') GROUP BY method
