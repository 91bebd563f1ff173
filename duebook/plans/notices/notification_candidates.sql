-- The overdue payments without a delivered notice.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
)
SELECT client_id, loan_name, payment_number, fio, phone,
    greatest(payment_fact_date::DATE - payment_date::DATE, 0)::INT AS days_late,
    greatest(paid_amount::BIGINT - paid_fact_amount, 0) AS shortfall,
    count(DISTINCT notice_id) AS earlier_attempts
FROM facts LEFT JOIN notices USING (client_id, loan_name, payment_number)
WHERE status
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'delivered') = 0
