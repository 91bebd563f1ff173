-- The flat mart.
SELECT client_id, fio, passport, gender, birth_date, education, count_of_children, job_type,
    region, family_status, income, loan_name, loan_amount, loan_start_date, loan_end_date,
    paid_amount, payment_number, payment_date, payment_fact_date, paid_fact_amount,
    payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
FROM payments
JOIN loans USING (client_id, loan_name)
JOIN borrowers USING (client_id)
