-- The unpaid instalments of July 1 to 30, 2025, of recently overdue loans and high-risk clients.
WITH scored AS (
    SELECT client_id, phone,
        10
        + CASE gender WHEN 'Мужчина' THEN 2 WHEN 'Женщина' THEN 1 ELSE 5 END
        + CASE
            WHEN age BETWEEN 18 AND 25 THEN 5 WHEN age BETWEEN 26 AND 35 THEN 3
            WHEN age BETWEEN 36 AND 45 THEN 2 WHEN age BETWEEN 46 AND 60 THEN 4
            WHEN age BETWEEN 61 AND 75 THEN 6 ELSE 5
        END
        + CASE education
            WHEN 'Начальное' THEN 6 WHEN 'Среднее' THEN 4 WHEN 'Высшее' THEN 2
            WHEN 'Два высших' THEN 1 ELSE 5
        END
        + CASE WHEN count_of_children BETWEEN 0 AND 4 THEN count_of_children + 1 ELSE 5 END
        + CASE job_type
            WHEN 'Работает по найму' THEN 2 WHEN 'ИП' THEN 4 WHEN 'Самозанятый' THEN 5
            WHEN 'Безработный' THEN 10 ELSE 5
        END
        + CASE family_status WHEN 'В браке' THEN 2 WHEN 'Не в браке' THEN 3 ELSE 5 END
        + 5 * ((region IS NULL)::INT + (address IS NULL)::INT + (phone IS NULL)::INT) AS risk_points
    FROM (SELECT *, floor((DATE '2025-06-30' - birth_date) / 365)::INT AS age FROM borrowers)
),
made AS (SELECT * FROM payments WHERE payment_fact_date::DATE <= DATE '2025-06-30'),
due_dates AS (
    SELECT client_id, loan_name, payment_number::INT - 1 AS steps, payment_date::DATE AS due, 2 AS votes
    FROM made
    UNION ALL
    SELECT client_id, loan_name, payment_numbers::INT - 1, loan_end_date::DATE, 1 FROM loans
),
ballots AS (
    SELECT client_id, loan_name, votes, due - loan_start_date::DATE AS elapsed,
        CASE
            WHEN due = loan_start_date::DATE + to_months(steps) THEN 0
            WHEN elapsed > 0 AND elapsed % (7 * steps) = 0 THEN elapsed // steps
        END AS spacing
    FROM due_dates JOIN loans USING (client_id, loan_name)
    WHERE steps > 0
),
spacings AS (
    SELECT client_id, loan_name, spacing::INT AS spacing FROM ballots WHERE spacing IS NOT NULL
    GROUP BY client_id, loan_name, spacing
    QUALIFY row_number() OVER (PARTITION BY client_id, loan_name ORDER BY sum(votes) DESC, spacing) = 1
),
schedule AS (
    SELECT *, (
        loan_start_date::DATE
        + IF(spacing > 0, to_days(spacing * (payment_number - 1)), to_months(payment_number - 1))
    )::DATE AS due_day
    FROM (SELECT *, unnest(range(1, payment_numbers::INT + 1))::INT AS payment_number FROM loans)
    LEFT JOIN spacings USING (client_id, loan_name)
),
lapses AS (
    SELECT client_id, loan_name, count(*) AS lapse_count
    FROM made JOIN loans USING (client_id, loan_name)
    WHERE payment_date::DATE >= DATE '2025-06-30' - 90
        AND (payment_fact_date > payment_date OR paid_fact_amount < paid_amount)
    GROUP BY ALL
)
SELECT client_id, loan_name, payment_number::SMALLINT AS payment_number, due_day,
    paid_amount AS amount_due, phone, risk_points, coalesce(lapse_count, 0) AS recent_overdue,
    IF(lapse_count IS NULL, 'high risk', 'recently overdue') AS reason
FROM schedule
JOIN scored USING (client_id)
LEFT JOIN lapses USING (client_id, loan_name)
ANTI JOIN made USING (client_id, loan_name, payment_number)
WHERE due_day BETWEEN DATE '2025-07-01' AND DATE '2025-07-30'
    AND (lapse_count > 0 OR risk_points > 30)
