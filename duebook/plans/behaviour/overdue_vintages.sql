-- By start year, the share of loans that had been overdue by each instalment.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
),
members AS (
    SELECT year(loan_start_date)::INT AS start_year,
        min(payment_number) FILTER (status) AS first_overdue
    FROM facts
    GROUP BY client_id, loan_name, loan_start_date
),
points AS (
    SELECT year(loan_start_date)::INT AS start_year, payment_number, count(*) AS paying_loans
    FROM facts
    GROUP BY ALL
)
SELECT start_year, payment_number, count(*) AS cohort_loans, paying_loans,
    count(*) FILTER (first_overdue = payment_number) AS first_overdue_loans,
    count(*) FILTER (first_overdue <= payment_number) AS ever_overdue_loans,
    ((20000 * ever_overdue_loans + cohort_loans) // nullif(2 * cohort_loans, 0) * 0.01)
        ::DECIMAL(5, 2) AS pct_ever_overdue
FROM points JOIN members USING (start_year)
GROUP BY start_year, payment_number, paying_loans
