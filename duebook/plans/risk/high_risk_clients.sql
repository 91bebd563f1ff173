-- The clients above 30 points, with their open loans.
WITH scored AS (
    SELECT client_id, age,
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
running AS (
    SELECT * FROM loans WHERE DATE '2025-06-30' BETWEEN loan_start_date::DATE AND loan_end_date::DATE
)
SELECT client_id, risk_points, count(loan_name) AS open_loans,
    coalesce(sum(loan_amount), 0)::BIGINT AS open_principal,
    coalesce(sum(paid_amount), 0)::BIGINT AS open_instalments
FROM scored LEFT JOIN running USING (client_id)
WHERE risk_points > 30
GROUP BY ALL
