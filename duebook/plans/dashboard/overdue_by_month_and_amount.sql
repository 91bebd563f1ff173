-- The share of overdue loans by month and loan size.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
)
SELECT date_trunc('month', payment_date)::DATE AS period,
    year(payment_date)::INT AS year,
    month(payment_date)::INT AS month,
    CASE
        WHEN loan_amount < 50000 THEN 'До 50 000'
        WHEN loan_amount < 100000 THEN 'До 100 000'
        WHEN loan_amount < 500000 THEN 'До 500 000'
        ELSE 'От 500 000'
    END AS loan_amount_bucket,
    count(DISTINCT (client_id, loan_name)) AS total_loans,
    count(DISTINCT (client_id, loan_name)) FILTER (status) AS total_overdue_loans,
    ((20000 * total_overdue_loans + total_loans) // nullif(2 * total_loans, 0) * 0.01)
        ::DECIMAL(5, 2) AS pct_overdue_loans,
    sum(loan_amount)::BIGINT AS sum_issued_loans,
    coalesce(sum(paid_fact_amount) FILTER (status), 0)::BIGINT AS sum_overdue_payments
FROM facts
GROUP BY 1, 2, 3, 4
ORDER BY period, loan_amount_bucket
