WITH distinct_rows AS (SELECT DISTINCT * FROM people),
     ordered AS (SELECT *, count(*) OVER (PARTITION BY person_id, created_at) AS n FROM distinct_rows),
     marked AS (SELECT *, row(name, birth_date, cpf, email, phone, address) AS r,
                       lag(row(name, birth_date, cpf, email, phone, address)) OVER w AS before, row_number() OVER w AS place
                FROM ordered WHERE n = 1 WINDOW w AS (PARTITION BY person_id ORDER BY created_at))
SELECT person_id, name, birth_date, cpf, email, phone, address, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY person_id ORDER BY created_at) AS valid_to
FROM marked WHERE place = 1 OR r IS DISTINCT FROM before
