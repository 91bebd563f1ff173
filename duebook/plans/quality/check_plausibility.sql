WITH owned AS (
    SELECT *, client_id IN (SELECT client_id FROM borrowers) AS has_client FROM loans
),
paid AS (
    SELECT * FROM payments LEFT JOIN loans USING (client_id, loan_name)
),
findings (entity, rule_name, offending_rows, first_client_id) AS (
    SELECT 'clients', 'age outside all bands', count(*), min(client_id)
    FROM borrowers WHERE floor((DATE '2025-06-30' - birth_date) / 365.0) NOT BETWEEN 18 AND 75
    UNION ALL SELECT 'clients', 'no income', count(*), min(client_id)
    FROM borrowers WHERE income <= 0
    UNION ALL SELECT 'clients', 'malformed passport', count(*), min(client_id)
    FROM borrowers WHERE NOT regexp_full_match(passport, '[0-9]{2} [0-9]{2} [0-9]{6}')
    UNION ALL SELECT 'clients', 'phone without digits', count(*), min(client_id)
    FROM borrowers WHERE NOT regexp_matches(phone, '[0-9]')
    UNION ALL SELECT 'loans', 'no client', count(*), min(client_id)
    FROM owned WHERE NOT has_client
    UNION ALL SELECT 'loans', 'no principal', count(*), min(client_id)
    FROM loans WHERE loan_amount <= 0
    UNION ALL SELECT 'loans', 'no instalments', count(*), min(client_id)
    FROM loans WHERE payment_numbers <= 0 OR paid_amount <= 0
    UNION ALL SELECT 'loans', 'ends before it starts', count(*), min(client_id)
    FROM loans WHERE loan_end_date < loan_start_date
    UNION ALL SELECT 'loans', 'instalments short of the principal', count(*), min(client_id)
    FROM loans WHERE (paid_amount::BIGINT + 1) * payment_numbers < loan_amount
    UNION ALL SELECT 'payments', 'no loan', count(*), min(client_id)
    FROM paid WHERE loan_amount IS NULL
    UNION ALL SELECT 'payments', 'nothing paid', count(*), min(client_id)
    FROM payments WHERE paid_fact_amount <= 0
    UNION ALL SELECT 'payments', 'number outside the term', count(*), min(client_id)
    FROM paid WHERE payment_number < 1 OR payment_number > payment_numbers
    UNION ALL SELECT 'payments', 'paid long before the loan starts', count(*), min(client_id)
    FROM paid WHERE loan_start_date::DATE - payment_fact_date::DATE > 31
    UNION ALL SELECT 'payments', 'paid in the future', count(*), min(client_id)
    FROM payments WHERE payment_fact_date::DATE > DATE '2025-06-30'
),
sizes (entity, row_count) AS (
    SELECT 'clients', count(*) FROM borrowers
    UNION ALL SELECT 'loans', count(*) FROM loans
    UNION ALL SELECT 'payments', count(*) FROM payments
)
SELECT entity, rule_name, row_count, offending_rows, first_client_id,
    ((offending_rows * 20000 + row_count) // nullif(row_count * 2, 0) * 0.01)::DECIMAL(5, 2)
        AS pct_offending
FROM findings JOIN sizes USING (entity)
