WITH adm AS (SELECT DISTINCT *, year(starts_on) * 2 + (month(starts_on) > 6)::INT AS term FROM admissions),
     enr AS (SELECT DISTINCT student_id, subject_id, year(enrolled_on) * 2 + (month(enrolled_on) > 6)::INT AS term FROM enrollments WHERE enrolled_on IS NOT NULL),
     ins AS (SELECT DISTINCT *, year(period) * 2 + (month(period) > 6)::INT AS term FROM installments),
     paid AS (SELECT installment_id, sum(amount_paid) AS received FROM (SELECT DISTINCT * FROM payments) p GROUP BY 1),
     billing AS (SELECT i.term, i.amount, paid.received,
                        (SELECT arg_max(a.course_id, (a.starts_on, a.admission_id)) FROM adm a WHERE a.student_id = c.student_id AND a.term <= i.term) AS course_id
                 FROM ins i JOIN (SELECT DISTINCT contract_id, student_id FROM contracts) c USING (contract_id) LEFT JOIN paid USING (installment_id)),
     marks AS (SELECT student_id, subject_id, coalesce(bool_or(final_grade >= 6 AND absences <= 15), false) AS ok FROM grades GROUP BY 1, 2),
     facts AS (SELECT course_id, term, count(DISTINCT student_id) AS a, 0 AS s, 0 AS g, 0 AS p, 0 AS b, 0 AS r FROM adm GROUP BY 1, 2
               UNION ALL SELECT s.course_id, e.term, 0, count(DISTINCT e.student_id), count(m.ok), count(*) FILTER (m.ok), 0, 0
                         FROM enr e JOIN subjects s USING (subject_id) LEFT JOIN marks m ON m.student_id = e.student_id AND m.subject_id = e.subject_id GROUP BY 1, 2
               UNION ALL SELECT course_id, term, 0, 0, 0, 0, coalesce(sum(amount), 0), coalesce(sum(received), 0) FROM billing GROUP BY 1, 2)
SELECT course_id, course_name, (term // 2)::INT AS year, (term % 2 + 1)::INT AS half, sum(a)::BIGINT AS n_admitted, sum(s)::BIGINT AS n_students,
       sum(g)::BIGINT AS n_graded, sum(p)::BIGINT AS n_passed, sum(b)::DECIMAL(20,2) AS billed, sum(r)::DECIMAL(20,2) AS received
FROM facts JOIN courses USING (course_id) GROUP BY ALL
