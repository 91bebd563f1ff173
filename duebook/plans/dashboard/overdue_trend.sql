-- The monthly share of overdue loans in the two middle buckets, and its changes.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
months AS (
    SELECT date_trunc('month', payment_date)::DATE AS period,
        count(DISTINCT (client_id, loan_name)) AS total_loans,
        count(DISTINCT (client_id, loan_name)) FILTER (status) AS total_overdue_loans,
        ((20000 * total_overdue_loans + total_loans) // nullif(2 * total_loans, 0) * 0.01)
            ::DECIMAL(5, 2) AS pct_overdue_loans
    FROM facts
    WHERE loan_amount >= 50000 AND loan_amount < 500000
    GROUP BY 1
)
SELECT this.*,
    (this.pct_overdue_loans - month_ago.pct_overdue_loans)::DECIMAL(5, 2) AS month_change,
    (this.pct_overdue_loans - year_ago.pct_overdue_loans)::DECIMAL(5, 2) AS year_change
FROM months this
LEFT JOIN months month_ago ON month_ago.period = this.period - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.period = this.period - INTERVAL 12 MONTH
