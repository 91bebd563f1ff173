-- Every loan's monthly instalments.
WITH schedule AS (
    SELECT *, (loan_start_date::DATE + to_months(payment_number - 1))::DATE AS due_day
    FROM (SELECT *, unnest(range(1, payment_numbers::INT + 1))::INT AS payment_number FROM loans)
)
SELECT client_id, loan_name, payment_number::SMALLINT AS payment_number, due_day,
    paid_amount AS amount_due,
    loan_amount - payment_number::BIGINT * paid_amount AS remaining_principal
FROM schedule
