-- The 100 earliest loans with their payments and owners.
WITH earliest AS (
    SELECT *, (row_number() OVER (ORDER BY loan_start_date, client_id, loan_name))::INT AS position
    FROM loans
    QUALIFY position <= 100
)
SELECT client_id, loan_name, position, fio, count(payment_number) AS payment_count,
    coalesce(sum(paid_fact_amount), 0)::BIGINT AS paid_total,
    (SELECT count(*) FROM borrowers SEMI JOIN earliest USING (client_id)) AS extract_clients
FROM earliest
LEFT JOIN borrowers USING (client_id)
LEFT JOIN payments USING (client_id, loan_name)
GROUP BY client_id, loan_name, position, fio
