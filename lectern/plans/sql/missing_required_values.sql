SELECT 'people' AS table_name, 'person_id' AS column_name, count(*) FILTER (WHERE person_id IS NULL) AS n_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS n_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'birth_date' AS column_name, count(*) FILTER (WHERE birth_date IS NULL) AS n_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'cpf' AS column_name, count(*) FILTER (WHERE cpf IS NULL) AS n_rows FROM people
UNION ALL
SELECT 'people' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS n_rows FROM people
UNION ALL
SELECT 'courses' AS table_name, 'course_id' AS column_name, count(*) FILTER (WHERE course_id IS NULL) AS n_rows FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'course_name' AS column_name, count(*) FILTER (WHERE course_name IS NULL) AS n_rows FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'semesters' AS column_name, count(*) FILTER (WHERE semesters IS NULL) AS n_rows FROM courses
UNION ALL
SELECT 'subjects' AS table_name, 'subject_id' AS column_name, count(*) FILTER (WHERE subject_id IS NULL) AS n_rows FROM subjects
UNION ALL
SELECT 'subjects' AS table_name, 'subject_name' AS column_name, count(*) FILTER (WHERE subject_name IS NULL) AS n_rows FROM subjects
UNION ALL
SELECT 'subjects' AS table_name, 'hours' AS column_name, count(*) FILTER (WHERE hours IS NULL) AS n_rows FROM subjects
UNION ALL
SELECT 'subjects' AS table_name, 'course_id' AS column_name, count(*) FILTER (WHERE course_id IS NULL) AS n_rows FROM subjects
UNION ALL
SELECT 'students' AS table_name, 'student_id' AS column_name, count(*) FILTER (WHERE student_id IS NULL) AS n_rows FROM students
UNION ALL
SELECT 'students' AS table_name, 'person_id' AS column_name, count(*) FILTER (WHERE person_id IS NULL) AS n_rows FROM students
UNION ALL
SELECT 'students' AS table_name, 'student_no' AS column_name, count(*) FILTER (WHERE student_no IS NULL) AS n_rows FROM students
UNION ALL
SELECT 'students' AS table_name, 'admitted_on' AS column_name, count(*) FILTER (WHERE admitted_on IS NULL) AS n_rows FROM students
UNION ALL
SELECT 'teachers' AS table_name, 'teacher_id' AS column_name, count(*) FILTER (WHERE teacher_id IS NULL) AS n_rows FROM teachers
UNION ALL
SELECT 'teachers' AS table_name, 'person_id' AS column_name, count(*) FILTER (WHERE person_id IS NULL) AS n_rows FROM teachers
UNION ALL
SELECT 'teachers' AS table_name, 'teacher_no' AS column_name, count(*) FILTER (WHERE teacher_no IS NULL) AS n_rows FROM teachers
UNION ALL
SELECT 'teachers' AS table_name, 'hired_on' AS column_name, count(*) FILTER (WHERE hired_on IS NULL) AS n_rows FROM teachers
UNION ALL
SELECT 'enrollments' AS table_name, 'student_id' AS column_name, count(*) FILTER (WHERE student_id IS NULL) AS n_rows FROM enrollments
UNION ALL
SELECT 'enrollments' AS table_name, 'subject_id' AS column_name, count(*) FILTER (WHERE subject_id IS NULL) AS n_rows FROM enrollments
UNION ALL
SELECT 'enrollments' AS table_name, 'enrolled_on' AS column_name, count(*) FILTER (WHERE enrolled_on IS NULL) AS n_rows FROM enrollments
UNION ALL
SELECT 'grades' AS table_name, 'grade_id' AS column_name, count(*) FILTER (WHERE grade_id IS NULL) AS n_rows FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'absences' AS column_name, count(*) FILTER (WHERE absences IS NULL) AS n_rows FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'student_id' AS column_name, count(*) FILTER (WHERE student_id IS NULL) AS n_rows FROM grades
UNION ALL
SELECT 'grades' AS table_name, 'subject_id' AS column_name, count(*) FILTER (WHERE subject_id IS NULL) AS n_rows FROM grades
UNION ALL
SELECT 'assignments' AS table_name, 'teacher_id' AS column_name, count(*) FILTER (WHERE teacher_id IS NULL) AS n_rows FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'subject_id' AS column_name, count(*) FILTER (WHERE subject_id IS NULL) AS n_rows FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'assigned_on' AS column_name, count(*) FILTER (WHERE assigned_on IS NULL) AS n_rows FROM assignments
UNION ALL
SELECT 'assignments' AS table_name, 'hours' AS column_name, count(*) FILTER (WHERE hours IS NULL) AS n_rows FROM assignments
UNION ALL
SELECT 'contracts' AS table_name, 'contract_id' AS column_name, count(*) FILTER (WHERE contract_id IS NULL) AS n_rows FROM contracts
UNION ALL
SELECT 'contracts' AS table_name, 'student_id' AS column_name, count(*) FILTER (WHERE student_id IS NULL) AS n_rows FROM contracts
UNION ALL
SELECT 'contracts' AS table_name, 'starts_on' AS column_name, count(*) FILTER (WHERE starts_on IS NULL) AS n_rows FROM contracts
UNION ALL
SELECT 'contracts' AS table_name, 'monthly_fee' AS column_name, count(*) FILTER (WHERE monthly_fee IS NULL) AS n_rows FROM contracts
UNION ALL
SELECT 'installments' AS table_name, 'installment_id' AS column_name, count(*) FILTER (WHERE installment_id IS NULL) AS n_rows FROM installments
UNION ALL
SELECT 'installments' AS table_name, 'contract_id' AS column_name, count(*) FILTER (WHERE contract_id IS NULL) AS n_rows FROM installments
UNION ALL
SELECT 'installments' AS table_name, 'period' AS column_name, count(*) FILTER (WHERE period IS NULL) AS n_rows FROM installments
UNION ALL
SELECT 'installments' AS table_name, 'due_on' AS column_name, count(*) FILTER (WHERE due_on IS NULL) AS n_rows FROM installments
UNION ALL
SELECT 'installments' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS n_rows FROM installments
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, count(*) FILTER (WHERE payment_id IS NULL) AS n_rows FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'installment_id' AS column_name, count(*) FILTER (WHERE installment_id IS NULL) AS n_rows FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'paid_on' AS column_name, count(*) FILTER (WHERE paid_on IS NULL) AS n_rows FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount_paid' AS column_name, count(*) FILTER (WHERE amount_paid IS NULL) AS n_rows FROM payments
