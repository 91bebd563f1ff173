-- Staged loans: the exported ones and the first row of each unseen one.
WITH first_loans AS (
    SELECT * FROM loan_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, loan_name ORDER BY batch_no, row_id) = 1
)
SELECT *, 'loans.json' AS file_name FROM loans
UNION ALL
SELECT * EXCLUDE (row_id, batch_no), 'loans_' || batch_no || '.json'
FROM first_loans ANTI JOIN loans USING (client_id, loan_name)
