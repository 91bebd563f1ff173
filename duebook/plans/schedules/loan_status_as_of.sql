-- Each loan's overdue status on 2024-12-31, with the instalments never paid.
WITH schedule AS (
    SELECT *, (loan_start_date::DATE + to_months(payment_number - 1))::DATE AS due_day
    FROM (SELECT *, unnest(range(1, payment_numbers::INT + 1))::INT AS payment_number FROM loans)
),
made AS (SELECT * FROM payments WHERE payment_fact_date::DATE <= DATE '2024-12-31'),
due AS (
    SELECT client_id, loan_name, due_day, payment_date IS NULL AS unpaid,
        payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status,
        if(unpaid, paid_amount, greatest(paid_amount::BIGINT - paid_fact_amount, 0)) AS owed
    FROM schedule LEFT JOIN made USING (client_id, loan_name, payment_number)
    WHERE due_day < DATE '2024-12-31'
)
SELECT client_id, loan_name,
    count(due_day) AS instalments_due,
    count(*) FILTER (unpaid) AS unpaid_count,
    count(*) FILTER (status) AS late_or_short_count,
    coalesce(sum(owed), 0)::BIGINT AS arrears,
    coalesce(DATE '2024-12-31' - min(due_day) FILTER (unpaid), 0)::INT AS days_past_due,
    unpaid_count + late_or_short_count > 0 AS is_overdue
FROM loans LEFT JOIN due USING (client_id, loan_name)
GROUP BY client_id, loan_name
