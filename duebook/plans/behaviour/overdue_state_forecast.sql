-- The expected states of running loans over the next twelve instalments.
WITH RECURSIVE states AS (
    SELECT *,
        CASE
            WHEN loan_amount < 50000 THEN 'До 50 000'
            WHEN loan_amount < 100000 THEN 'До 100 000'
            WHEN loan_amount < 500000 THEN 'До 500 000'
            ELSE 'От 500 000'
        END AS loan_amount_bucket,
        CASE
            WHEN payment_fact_date > payment_date AND paid_fact_amount < paid_amount THEN 'both'
            WHEN payment_fact_date > payment_date THEN 'late'
            WHEN paid_fact_amount < paid_amount THEN 'short'
            ELSE 'on_time'
        END AS state,
        payment_number = max(payment_number) OVER (PARTITION BY client_id, loan_name) AS is_last
    FROM payments JOIN loans USING (client_id, loan_name)
),
moves AS (
    SELECT earlier.loan_amount_bucket, earlier.state, later.state AS target, count(*) AS n
    FROM states earlier JOIN states later USING (client_id, loan_name)
    WHERE later.payment_number = earlier.payment_number::INT + 1
    GROUP BY ALL
),
chances AS (
    SELECT *, n / sum(n) OVER (PARTITION BY loan_amount_bucket, state) AS chance FROM moves
),
forecast AS (
    SELECT loan_amount_bucket, 0 AS step, state, count(*)::DOUBLE AS expected
    FROM states
    WHERE is_last AND payment_number < payment_numbers AND loan_end_date::DATE > DATE '2025-06-30'
    GROUP BY ALL
    UNION ALL
    SELECT loan_amount_bucket, step + 1, coalesce(target, state), sum(expected * coalesce(chance, 1))
    FROM forecast LEFT JOIN chances USING (loan_amount_bucket, state)
    WHERE step < 12
    GROUP BY ALL
),
cells AS (
    SELECT DISTINCT loan_amount_bucket, step, unnest(['on_time', 'late', 'short', 'both']) AS state
    FROM forecast
)
SELECT loan_amount_bucket, step, state, coalesce(expected, 0) AS expected_loans
FROM cells LEFT JOIN forecast USING (loan_amount_bucket, step, state)
