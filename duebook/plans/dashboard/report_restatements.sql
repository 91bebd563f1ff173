WITH added AS (
    SELECT * EXCLUDE (row_id)
    FROM payment_feed ANTI JOIN payments USING (client_id, loan_name, payment_number)
    WHERE payment_number IS NOT NULL AND payment_date IS NOT NULL
        AND payment_fact_date IS NOT NULL AND paid_fact_amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, loan_name, payment_number ORDER BY batch_no, row_id
    ) = 1
),
facts AS (
    SELECT batch_no, (client_id, loan_name) AS loan,
        date_trunc('month', payment_date)::DATE AS period,
        payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS overdue
    FROM (SELECT * FROM added UNION ALL BY NAME SELECT * FROM payments)
    JOIN loans USING (client_id, loan_name) SEMI JOIN borrowers USING (client_id)
),
touched AS (
    SELECT DISTINCT batch_no AS delivery, period FROM facts WHERE batch_no IS NOT NULL
),
known AS (
    SELECT *, batch_no IS DISTINCT FROM delivery AS earlier
    FROM touched JOIN facts USING (period)
    WHERE batch_no IS NULL OR batch_no <= delivery
),
counts AS (
    SELECT delivery AS batch_no, period,
        count(*) FILTER (NOT earlier) AS added_payments,
        count(DISTINCT loan) FILTER (earlier) AS loans_before,
        count(DISTINCT loan) FILTER (earlier AND overdue) AS overdue_before,
        count(DISTINCT loan) AS loans_after,
        count(DISTINCT loan) FILTER (overdue) AS overdue_after
    FROM known
    GROUP BY delivery, period
)
SELECT *,
    ((overdue_before * 20000 + loans_before) // nullif(loans_before * 2, 0) * 0.01)::DECIMAL(5, 2)
        AS pct_before,
    ((overdue_after * 20000 + loans_after) // (loans_after * 2) * 0.01)::DECIMAL(5, 2) AS pct_after
FROM counts
