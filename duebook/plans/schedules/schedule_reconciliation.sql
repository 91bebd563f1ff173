-- The loans whose payments do not match their schedule.
WITH schedule AS (
    SELECT *, (loan_start_date::DATE + to_months(payment_number - 1))::DATE AS due_day
    FROM (SELECT *, unnest(range(1, payment_numbers::INT + 1))::INT AS payment_number FROM loans)
),
compared AS (
    SELECT client_id, loan_name, payment_number,
        payment_date IS NULL AND due_day < DATE '2025-06-30' AS missing,
        due_day IS NULL AS extra,
        payment_date::DATE <> due_day AS moved
    FROM schedule FULL JOIN payments USING (client_id, loan_name, payment_number)
)
SELECT client_id, loan_name,
    count(*) FILTER (missing) AS missing_count,
    min(payment_number) FILTER (missing) AS first_missing,
    count(*) FILTER (extra) AS extra_count,
    count(*) FILTER (moved) AS moved_count
FROM compared SEMI JOIN loans USING (client_id, loan_name)
WHERE missing OR extra OR moved
GROUP BY ALL
