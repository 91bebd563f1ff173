-- The mart of the book, and the rows that the feeds add to it.
WITH sound_clients AS (
    SELECT * FROM borrower_feed
    WHERE client_id IS NOT NULL AND fio IS NOT NULL AND passport IS NOT NULL
        AND birth_date IS NOT NULL AND income IS NOT NULL
        AND gender IN ('Мужчина', 'Женщина')
        AND education IN ('Начальное', 'Среднее', 'Высшее', 'Два высших')
        AND job_type IN ('Работает по найму', 'ИП', 'Самозанятый', 'Безработный')
        AND (family_status IS NULL OR family_status IN ('В браке', 'Не в браке'))
),
first_loans AS (
    SELECT * FROM loan_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, loan_name ORDER BY batch_no, row_id) = 1
),
first_payments AS (
    SELECT * FROM payment_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, loan_name, payment_number ORDER BY batch_no, row_id
    ) = 1
),
all_clients AS (
    SELECT * FROM borrowers ANTI JOIN sound_clients USING (client_id)
    UNION ALL
    SELECT * EXCLUDE (row_id, batch_no) FROM sound_clients
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY batch_no DESC, row_id DESC) = 1
),
all_loans AS (
    SELECT * FROM loans
    UNION ALL
    SELECT * EXCLUDE (row_id, batch_no) FROM first_loans ANTI JOIN loans USING (client_id, loan_name)
),
all_payments AS (
    SELECT * FROM payments
    UNION ALL
    SELECT * EXCLUDE (row_id, batch_no)
    FROM first_payments ANTI JOIN payments USING (client_id, loan_name, payment_number)
),
stored AS (
    SELECT * FROM payments JOIN loans USING (client_id, loan_name) JOIN borrowers USING (client_id)
),
added AS (
    SELECT * FROM all_payments
    JOIN all_loans USING (client_id, loan_name)
    JOIN all_clients USING (client_id)
    ANTI JOIN stored USING (client_id, loan_name, payment_number)
)
SELECT client_id, fio, passport, gender, birth_date, education, count_of_children, job_type,
    region, family_status, income, loan_name, loan_amount, loan_start_date, loan_end_date,
    paid_amount, payment_number, payment_date, payment_fact_date, paid_fact_amount,
    payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status, is_new
FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM added)
