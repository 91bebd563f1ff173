-- Client rows that change the pairing of id and passport.
WITH pairs AS (
    SELECT row_id, batch_no, client_id, passport FROM borrower_feed
    WHERE client_id IS NOT NULL AND passport IS NOT NULL
),
compared AS (
    SELECT *,
        nullif((
            SELECT arg_max(client_id, (batch_no, row_id)) FROM pairs
            WHERE passport = own.passport AND batch_no < own.batch_no
        ), client_id) AS old_client_id,
        nullif((
            SELECT arg_max(passport, (batch_no, row_id)) FROM pairs
            WHERE client_id = own.client_id AND batch_no < own.batch_no
        ), passport) AS old_passport
    FROM pairs own
)
SELECT *,
    EXISTS (FROM loan_feed WHERE client_id = own.old_client_id AND batch_no < own.batch_no)
        AS strands_loans
FROM compared own
WHERE old_client_id IS NOT NULL OR old_passport IS NOT NULL
