WITH rules AS (
    SELECT grace_days, unnest([0, 100, 1000]) AS tolerance
    FROM (SELECT unnest([0, 1, 3, 10, 30]) AS grace_days)
),
facts AS (
    SELECT *, unnest([0, 1, 3, 10, 30]) AS grace_days
    FROM payments JOIN loans USING (client_id, loan_name) SEMI JOIN borrowers USING (client_id)
),
per_loan AS (
    SELECT grace_days, tolerance, count(*) AS payments,
        count(*) FILTER (
            payment_fact_date > payment_date + to_days(grace_days)
            OR paid_amount::BIGINT - paid_fact_amount > tolerance
        ) AS overdue
    FROM (SELECT *, unnest([0, 100, 1000]) AS tolerance FROM facts)
    GROUP BY grace_days, tolerance, client_id, loan_name
),
counts AS (
    SELECT grace_days, tolerance,
        coalesce(sum(payments), 0)::BIGINT AS payment_count,
        coalesce(sum(overdue), 0)::BIGINT AS overdue_count,
        count(payments) AS total_loans,
        count(*) FILTER (overdue > 0) AS total_overdue_loans
    FROM rules LEFT JOIN per_loan USING (grace_days, tolerance)
    GROUP BY grace_days, tolerance
)
SELECT *,
    ((overdue_count * 20000 + payment_count) // nullif(payment_count * 2, 0) * 0.01)::DECIMAL(5, 2)
        AS pct_overdue,
    ((total_overdue_loans * 20000 + total_loans) // nullif(total_loans * 2, 0) * 0.01)::DECIMAL(5, 2)
        AS pct_overdue_loans
FROM counts
