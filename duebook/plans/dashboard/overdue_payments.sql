-- Every overdue payment with its reason, delay and shortfall.
SELECT client_id, loan_name, payment_number, payment_date, payment_fact_date, paid_fact_amount,
    CASE
        WHEN payment_fact_date > payment_date AND paid_fact_amount < paid_amount THEN 'both'
        WHEN payment_fact_date > payment_date THEN 'late'
        WHEN paid_fact_amount < paid_amount THEN 'short'
        ELSE 'on_time'
    END AS reason,
    greatest(payment_fact_date::DATE - payment_date::DATE, 0)::INT AS days_late,
    greatest(paid_amount::BIGINT - paid_fact_amount, 0) AS shortfall
FROM payments
JOIN loans USING (client_id, loan_name)
WHERE reason <> 'on_time'
