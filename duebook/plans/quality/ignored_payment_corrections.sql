-- The payments whose last delivered row differs from their first.
WITH first_loans AS (
    SELECT * FROM loan_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, loan_name ORDER BY batch_no, row_id) = 1
),
sound_payments AS (SELECT * FROM payment_feed WHERE COLUMNS(*) IS NOT NULL),
versions AS (
    SELECT p.*,
        CASE WHEN paid_amount IS NOT NULL
            THEN payment_fact_date > payment_date OR paid_fact_amount < paid_amount
        END AS status,
        row_number() OVER (payment ORDER BY p.batch_no, p.row_id) AS place,
        count(*) OVER payment AS places
    FROM sound_payments p LEFT JOIN first_loans USING (client_id, loan_name)
    WINDOW payment AS (PARTITION BY client_id, loan_name, payment_number)
)
SELECT client_id, loan_name, payment_number,
    kept.batch_no AS kept_batch, latest.batch_no AS latest_batch,
    latest.paid_fact_amount::BIGINT - kept.paid_fact_amount AS amount_change,
    kept.status AS kept_status, latest.status AS latest_status
FROM versions kept JOIN versions latest USING (client_id, loan_name, payment_number)
WHERE kept.place = 1 AND latest.place = latest.places
    AND (kept.payment_date, kept.payment_fact_date, kept.paid_fact_amount)
        <> (latest.payment_date, latest.payment_fact_date, latest.paid_fact_amount)
