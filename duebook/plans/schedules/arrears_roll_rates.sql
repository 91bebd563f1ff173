-- Where the loans in arrears at a month end stand at the next one, by year.
WITH schedule AS (
    SELECT *, (loan_start_date::DATE + to_months(payment_number - 1))::DATE AS due_day
    FROM (SELECT *, unnest(range(1, payment_numbers::INT + 1))::INT AS payment_number FROM loans)
),
month_ends AS (
    SELECT n, last_day(DATE '2010-01-01' + to_months(n::INT)) AS month_end FROM range(186) months(n)
),
in_arrears AS (
    SELECT client_id, loan_name, n, month_end, sum(paid_amount) AS amount,
        month_end - min(due_day) AS days,
        CASE
            WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            ELSE '91+'
        END AS band
    FROM schedule
    LEFT JOIN payments USING (client_id, loan_name, payment_number)
    JOIN month_ends
        ON due_day < month_end AND month_end < coalesce(payment_fact_date::DATE, DATE '9999-12-31')
    GROUP BY client_id, loan_name, n, month_end
),
moves AS (
    SELECT year(a.month_end)::INT AS year, a.band AS from_band, coalesce(b.band, 'cured') AS to_band,
        count(*) AS loan_count, sum(a.amount)::BIGINT AS open_amount
    FROM in_arrears a
    LEFT JOIN in_arrears b
        ON b.client_id = a.client_id AND b.loan_name = a.loan_name AND b.n = a.n + 1
    WHERE a.n < 185
    GROUP BY ALL
)
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY year, from_band) AS share FROM moves
