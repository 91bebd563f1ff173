-- The overdue report recomputed over the stored and the newly delivered payments.
WITH first_payments AS (
    SELECT * FROM payment_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, loan_name, payment_number ORDER BY batch_no, row_id
    ) = 1
),
together AS (
    SELECT *, false AS is_new FROM payments
    UNION ALL BY NAME
    SELECT *, true AS is_new
    FROM first_payments ANTI JOIN payments USING (client_id, loan_name, payment_number)
),
facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM together
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
)
SELECT date_trunc('month', payment_date)::DATE AS period,
    CASE
        WHEN loan_amount < 50000 THEN 'До 50 000'
        WHEN loan_amount < 100000 THEN 'До 100 000'
        WHEN loan_amount < 500000 THEN 'До 500 000'
        ELSE 'От 500 000'
    END AS loan_amount_bucket,
    count(DISTINCT (client_id, loan_name)) AS total_loans,
    count(DISTINCT (client_id, loan_name)) FILTER (status) AS total_overdue_loans,
    coalesce(sum(paid_fact_amount) FILTER (status), 0)::BIGINT AS sum_overdue_payments,
    count(*) FILTER (is_new) AS added_payments
FROM facts
GROUP BY ALL
