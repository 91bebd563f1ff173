-- Overdue client-months by the share of income that was due.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
months AS (
    SELECT client_id, income::BIGINT AS income, date_trunc('month', payment_date)::DATE AS period,
        sum(paid_amount) * 100 AS due, count(DISTINCT loan_name) > 1 AS several_loans,
        bool_or(status) AS status
    FROM facts
    GROUP BY ALL
)
SELECT
    CASE
        WHEN income <= 0 THEN 'no income'
        WHEN due < 10 * income THEN '0-10' WHEN due < 30 * income THEN '10-30'
        WHEN due < 50 * income THEN '30-50' WHEN due < 100 * income THEN '50-100'
        ELSE '100+'
    END AS burden_band,
    several_loans,
    count(*) AS client_months,
    count(*) FILTER (status) AS overdue_months,
    count(DISTINCT client_id) AS client_count,
    ((20000 * overdue_months + client_months) // nullif(2 * client_months, 0) * 0.01)
        ::DECIMAL(5, 2) AS pct_overdue
FROM months
GROUP BY 1, 2
