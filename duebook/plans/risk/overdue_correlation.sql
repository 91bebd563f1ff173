-- Pearson's coefficient of each loan's overdue rate with five features.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
observations AS (
    SELECT client_id, loan_name, loan_amount, payment_numbers, income, count_of_children,
        floor((DATE '2025-06-30' - birth_date) / 365)::INT AS age, avg(status::INT) AS rate
    FROM facts
    GROUP BY ALL
),
listed AS (
    UNPIVOT observations ON loan_amount, payment_numbers, income, count_of_children, age
    INTO NAME feature VALUE value
),
features AS (
    SELECT unnest(['loan_amount', 'payment_numbers', 'income', 'count_of_children', 'age']) AS feature
)
SELECT feature, count(value) AS loan_count,
    CASE WHEN min(value) < max(value) AND min(rate) < max(rate) THEN corr(value, rate) END
        AS correlation
FROM features LEFT JOIN listed USING (feature)
GROUP BY feature
