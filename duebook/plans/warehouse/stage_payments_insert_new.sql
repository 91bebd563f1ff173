-- The first row of each delivered payment that the stored table lacks.
WITH first_payments AS (
    SELECT * FROM payment_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, loan_name, payment_number ORDER BY batch_no, row_id
    ) = 1
)
SELECT * EXCLUDE (row_id, batch_no), 'payments_' || batch_no || '.json' AS file_name
FROM first_payments ANTI JOIN payments USING (client_id, loan_name, payment_number)
