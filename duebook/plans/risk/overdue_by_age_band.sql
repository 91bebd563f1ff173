-- Lending and overdue payments per age band.
WITH banded AS (
    SELECT client_id,
        CASE
            WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 60 THEN '46-60'
            WHEN age BETWEEN 61 AND 75 THEN '61-75' ELSE 'other'
        END AS age_band
    FROM (SELECT *, floor((DATE '2025-06-30' - birth_date) / 365)::INT AS age FROM borrowers)
),
joined AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status,
        row_number() OVER (PARTITION BY client_id, loan_name) = 1 AS once_per_loan
    FROM banded
    LEFT JOIN loans USING (client_id)
    LEFT JOIN payments USING (client_id, loan_name)
)
SELECT age_band, count(DISTINCT client_id) AS client_count,
    count(loan_name) FILTER (once_per_loan) AS loan_count,
    coalesce(sum(loan_amount) FILTER (once_per_loan), 0)::BIGINT AS principal,
    count(payment_number) AS payment_count,
    count(*) FILTER (status) AS overdue_count,
    ((20000 * overdue_count + payment_count) // nullif(2 * payment_count, 0) * 0.01)
        ::DECIMAL(5, 2) AS pct_overdue
FROM joined
GROUP BY age_band
