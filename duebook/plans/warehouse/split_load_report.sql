-- The overdue report after each of five cumulative parts.
WITH ordered AS (
    SELECT *, count(*) OVER () AS loan_count,
        row_number() OVER (ORDER BY loan_start_date, client_id, loan_name) AS position
    FROM loans SEMI JOIN borrowers USING (client_id)
),
parts AS (
    SELECT *, unnest(range((position - 1) // (loan_count // 5 + 1) + 1, 6))::INT AS part_no
    FROM ordered
),
facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM parts JOIN payments USING (client_id, loan_name)
)
SELECT part_no, date_trunc('month', payment_date)::DATE AS period,
    CASE
        WHEN loan_amount < 50000 THEN 'До 50 000'
        WHEN loan_amount < 100000 THEN 'До 100 000'
        WHEN loan_amount < 500000 THEN 'До 500 000'
        ELSE 'От 500 000'
    END AS loan_amount_bucket,
    count(DISTINCT (client_id, loan_name)) AS total_loans,
    count(DISTINCT (client_id, loan_name)) FILTER (status) AS total_overdue_loans,
    coalesce(sum(paid_fact_amount) FILTER (status), 0)::BIGINT AS sum_overdue_payments
FROM facts
GROUP BY ALL
