-- The clients with overdue loans.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, loan_name, status) = 1 AS once FROM facts
)
SELECT client_id, fio, region,
    count(DISTINCT loan_name) AS total_loans,
    count(DISTINCT loan_name) FILTER (status) AS overdue_loans,
    (sum(loan_amount) FILTER (status AND once))::BIGINT AS overdue_principal,
    count(*) FILTER (status) AS overdue_count,
    sum(greatest(paid_amount::BIGINT - paid_fact_amount, 0))::BIGINT AS shortfall,
    max(greatest(payment_fact_date::DATE - payment_date::DATE, 0))::INT AS max_days_late,
    (max(payment_date) FILTER (status))::DATE AS last_overdue_day
FROM marked
GROUP BY ALL
HAVING bool_or(status)
