-- The overdue payments of 2023 by region, gender and job type, ranked.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
counted AS (
    SELECT dimension, coalesce(value, '(unknown)') AS dimension_value,
        count(*) AS overdue_count, count(DISTINCT client_id) AS debtor_count
    FROM (
        SELECT client_id, unnest(['region', 'gender', 'job_type']) AS dimension,
            unnest([region, gender, job_type]) AS value
        FROM facts
        WHERE status AND year(payment_date) = 2023
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (whole),
    ((20000 * overdue_count + whole) // nullif(2 * whole, 0) * 0.01)
        ::DECIMAL(5, 2) AS share_pct,
    (dense_rank() OVER (PARTITION BY dimension ORDER BY overdue_count DESC))::INT AS value_rank
FROM (SELECT *, (sum(overdue_count) OVER (PARTITION BY dimension))::BIGINT AS whole FROM counted)
