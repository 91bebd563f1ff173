-- The unseen delivered payments that have a loan, with their overdue flag.
WITH first_loans AS (
    SELECT * FROM loan_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, loan_name ORDER BY batch_no, row_id) = 1
),
first_payments AS (
    SELECT * FROM payment_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, loan_name, payment_number ORDER BY batch_no, row_id
    ) = 1
),
all_loans AS (
    SELECT * FROM loans
    UNION ALL
    SELECT * EXCLUDE (row_id, batch_no) FROM first_loans ANTI JOIN loans USING (client_id, loan_name)
)
SELECT client_id, loan_name, payment_number, payment_date, payment_fact_date, paid_fact_amount,
    payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
FROM first_payments
JOIN all_loans USING (client_id, loan_name)
ANTI JOIN payments USING (client_id, loan_name, payment_number)
