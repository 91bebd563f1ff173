-- The money due and received each month, with the running gap.
WITH schedule AS (
    SELECT *, (loan_start_date::DATE + to_months(payment_number - 1))::DATE AS due_day
    FROM (SELECT *, unnest(range(1, payment_numbers::INT + 1))::INT AS payment_number FROM loans)
),
due AS (
    SELECT date_trunc('month', due_day)::DATE AS period, count(*) AS n, sum(paid_amount) AS amount
    FROM schedule
    GROUP BY ALL
),
received AS (
    SELECT date_trunc('month', payment_fact_date)::DATE AS period, count(*) AS n,
        sum(paid_fact_amount) AS amount
    FROM payments JOIN loans USING (client_id, loan_name)
    GROUP BY ALL
)
SELECT period,
    coalesce(due.n, 0) AS instalments_due,
    coalesce(due.amount, 0)::BIGINT AS amount_due,
    coalesce(received.n, 0) AS payments_received,
    coalesce(received.amount, 0)::BIGINT AS amount_received,
    (sum(amount_due - amount_received) OVER (ORDER BY period))::BIGINT AS running_gap
FROM due FULL JOIN received USING (period)
