-- Delivered loans and payments whose parent had not been delivered yet.
WITH children AS (
    SELECT 'loan_client' AS rule_name, row_id, batch_no, client_id, loan_name,
        (SELECT min(batch_no) FROM borrower_feed WHERE client_id = child.client_id) AS resolved_in
    FROM loan_feed child
    WHERE client_id IS NOT NULL
    UNION ALL
    SELECT 'payment_client', row_id, batch_no, client_id, loan_name,
        (SELECT min(batch_no) FROM borrower_feed WHERE client_id = child.client_id)
    FROM payment_feed child
    WHERE client_id IS NOT NULL
    UNION ALL
    SELECT 'payment_loan', row_id, batch_no, client_id, loan_name,
        (
            SELECT min(batch_no) FROM loan_feed
            WHERE client_id = child.client_id AND loan_name = child.loan_name
        )
    FROM payment_feed child
    WHERE client_id IS NOT NULL AND loan_name IS NOT NULL
)
SELECT * FROM children WHERE resolved_in IS NULL OR resolved_in > batch_no
