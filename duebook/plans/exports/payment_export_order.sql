-- The payments in export order.
SELECT client_id, loan_name, payment_number, payment_date, payment_fact_date, paid_fact_amount,
    row_number() OVER (ORDER BY loan_start_date, payment_number, client_id, loan_name) AS position
FROM payments JOIN loans USING (client_id, loan_name)
