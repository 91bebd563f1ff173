-- Distinct loans and clients for every month, year and amount filter.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
periods AS (
    SELECT *,
        CASE
            WHEN loan_amount < 50000 THEN 'До 50 000'
            WHEN loan_amount < 100000 THEN 'До 100 000'
            WHEN loan_amount < 500000 THEN 'До 500 000'
            ELSE 'От 500 000'
        END AS loan_amount_bucket,
        unnest([strftime(payment_date, '%Y-%m'), strftime(payment_date, '%Y'), 'all']) AS label
    FROM facts
),
cells AS (
    SELECT *, row_number() OVER (PARTITION BY label, bucket, client_id, loan_name) = 1 AS once_per_loan
    FROM (SELECT *, unnest([loan_amount_bucket, 'all']) AS bucket FROM periods)
)
SELECT label AS period_label, bucket AS loan_amount_bucket,
    count(DISTINCT (client_id, loan_name)) AS total_loans,
    count(DISTINCT client_id) AS total_clients,
    count(DISTINCT (client_id, loan_name)) FILTER (status) AS overdue_loans,
    count(DISTINCT client_id) FILTER (status) AS overdue_clients,
    (sum(loan_amount) FILTER (once_per_loan))::BIGINT AS principal,
    coalesce(sum(paid_fact_amount) FILTER (status), 0)::BIGINT AS overdue_paid
FROM cells
GROUP BY label, bucket
