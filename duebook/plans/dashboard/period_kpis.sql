-- Loans, overdue loans, principal and overdue debt over the payments due in 2023.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
chosen AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, loan_name) = 1 AS once_per_loan
    FROM facts
    WHERE year(payment_date) = 2023
)
SELECT
    count(DISTINCT (client_id, loan_name)) AS total_loans,
    count(DISTINCT (client_id, loan_name)) FILTER (status) AS total_overdue_loans,
    ((20000 * total_overdue_loans + total_loans) // nullif(2 * total_loans, 0) * 0.01)
        ::DECIMAL(5, 2) AS pct_overdue_loans,
    coalesce(sum(loan_amount) FILTER (once_per_loan), 0)::BIGINT AS principal,
    coalesce(sum(paid_fact_amount) FILTER (status), 0)::BIGINT AS overdue_paid,
    coalesce(sum(greatest(paid_amount::BIGINT - paid_fact_amount, 0)), 0)::BIGINT AS shortfall
FROM chosen
