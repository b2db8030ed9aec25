SELECT DISTINCT contract_id, student_id, starts_on, ends_on FROM contracts WHERE ends_on < starts_on
