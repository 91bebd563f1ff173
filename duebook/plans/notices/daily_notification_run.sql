-- The messages queued by the runs of 27, 28 and 30 June 2025.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
told AS (
    SELECT client_id, loan_name, payment_number, min(sent_at)::DATE AS told_on
    FROM notices
    WHERE outcome = 'delivered'
    GROUP BY ALL
),
chances AS (
    SELECT *, unnest([DATE '2025-06-27', DATE '2025-06-28', DATE '2025-06-30']) AS run_day
    FROM facts LEFT JOIN told USING (client_id, loan_name, payment_number)
    WHERE status
),
queued AS (
    SELECT * FROM chances
    WHERE payment_fact_date::DATE <= run_day AND (told_on IS NULL OR told_on > run_day)
    QUALIFY run_day = min(run_day) OVER (PARTITION BY client_id, loan_name, payment_number)
)
SELECT run_day, client_id, phone, count(*) AS payment_count,
    sum(greatest(paid_amount::BIGINT - paid_fact_amount, 0))::BIGINT AS shortfall,
    min(payment_date)::DATE AS oldest_due_day
FROM queued
GROUP BY ALL
