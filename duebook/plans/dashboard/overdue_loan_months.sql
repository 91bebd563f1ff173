-- The loans behind each month's overdue count.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
)
SELECT client_id, loan_name, date_trunc('month', payment_date)::DATE AS period, loan_amount,
    CASE
        WHEN loan_amount < 50000 THEN 'До 50 000'
        WHEN loan_amount < 100000 THEN 'До 100 000'
        WHEN loan_amount < 500000 THEN 'До 500 000'
        ELSE 'От 500 000'
    END AS loan_amount_bucket,
    count(*) AS payment_count,
    count(*) FILTER (status) AS overdue_count,
    coalesce(sum(paid_fact_amount) FILTER (status), 0)::BIGINT AS overdue_paid
FROM facts
GROUP BY ALL
HAVING bool_or(status)
