-- Runs of three or more consecutive overdue instalments.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
),
marked AS (
    SELECT *,
        lead(payment_number) OVER loan IS NULL AS is_last,
        (lag(status) OVER loan AND lag(payment_number::INT) OVER loan + 1 = payment_number) IS NOT TRUE
            AS starts
    FROM facts
    WINDOW loan AS (PARTITION BY client_id, loan_name ORDER BY payment_number)
),
runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY client_id, loan_name ORDER BY payment_number) AS run
    FROM marked
    WHERE status
)
SELECT client_id, loan_name, min(payment_number) AS first_number, count(*)::INT AS streak_length,
    arg_min(payment_date, payment_number)::DATE AS first_due_day,
    sum(greatest(paid_amount::BIGINT - paid_fact_amount, 0))::BIGINT AS shortfall,
    bool_or(is_last) AS ongoing
FROM runs
GROUP BY client_id, loan_name, run
HAVING count(*) >= 3
