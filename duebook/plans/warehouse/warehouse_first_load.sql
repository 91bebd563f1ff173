-- The control totals of the seven tables after loading the exported book.
WITH facts AS (
    SELECT *, payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM payments
    JOIN loans USING (client_id, loan_name)
    JOIN borrowers USING (client_id)
),
contents AS (
    SELECT 'clients' AS source, count(*) AS n, sum(income) AS amount, NULL AS overdue FROM borrowers
    UNION ALL
    SELECT 'loans', count(*), sum(loan_amount), NULL FROM loans JOIN borrowers USING (client_id)
    UNION ALL
    SELECT 'payments', count(*), sum(paid_fact_amount), count(*) FILTER (status) FROM facts
),
layout (layer, table_name, source) AS (
    VALUES ('staging', 'clients', 'clients'), ('core', 'clients', 'clients'),
        ('staging', 'loans', 'loans'), ('core', 'loans', 'loans'),
        ('staging', 'payments', 'payments'), ('core', 'payments', 'payments'),
        ('mart', 'data_mart', 'payments')
)
SELECT layer, table_name, n AS row_count, coalesce(amount, 0)::BIGINT AS amount_total,
    CASE WHEN layer <> 'staging' THEN overdue END AS overdue_rows
FROM layout JOIN contents USING (source)
