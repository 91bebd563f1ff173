-- The loans with open instalments at every month end, by days past due.
WITH schedule AS (
    SELECT *, (loan_start_date::DATE + to_months(payment_number - 1))::DATE AS due_day
    FROM (SELECT *, unnest(range(1, payment_numbers::INT + 1))::INT AS payment_number FROM loans)
),
month_ends AS (
    SELECT last_day(DATE '2010-01-01' + to_months(n::INT)) AS month_end FROM range(186) months(n)
),
in_arrears AS (
    SELECT month_end, month_end - min(due_day) AS days, count(*) AS n, sum(paid_amount) AS amount
    FROM schedule
    LEFT JOIN payments USING (client_id, loan_name, payment_number)
    JOIN month_ends
        ON due_day < month_end AND month_end < coalesce(payment_fact_date::DATE, DATE '9999-12-31')
    GROUP BY month_end, client_id, loan_name
)
SELECT month_end,
    CASE
        WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
        ELSE '91+'
    END AS band,
    count(*) AS loan_count,
    sum(n)::BIGINT AS open_instalments,
    sum(amount)::BIGINT AS open_amount
FROM in_arrears
GROUP BY ALL
