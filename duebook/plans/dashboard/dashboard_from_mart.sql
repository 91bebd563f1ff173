-- Each year's cards, debtors and debtor portrait, by the clients as they were at each load.
WITH sound_clients AS (
    SELECT * FROM borrower_feed
    WHERE client_id IS NOT NULL AND fio IS NOT NULL AND passport IS NOT NULL
        AND birth_date IS NOT NULL AND income IS NOT NULL
        AND gender IN ('Мужчина', 'Женщина')
        AND education IN ('Начальное', 'Среднее', 'Высшее', 'Два высших')
        AND job_type IN ('Работает по найму', 'ИП', 'Самозанятый', 'Безработный')
        AND (family_status IS NULL OR family_status IN ('В браке', 'Не в браке'))
),
sound_loans AS (SELECT * FROM loan_feed WHERE COLUMNS(*) IS NOT NULL),
sound_payments AS (SELECT * FROM payment_feed WHERE COLUMNS(*) IS NOT NULL),
good_loans AS (
    SELECT * FROM sound_loans l
    SEMI JOIN sound_clients c ON c.client_id = l.client_id AND c.batch_no <= l.batch_no
),
good_payments AS (
    SELECT * FROM sound_payments p
    SEMI JOIN good_loans l
        ON l.client_id = p.client_id AND l.loan_name = p.loan_name AND l.batch_no <= p.batch_no
),
kept_loans AS (
    SELECT * FROM good_loans
    QUALIFY row_number() OVER (PARTITION BY client_id, loan_name ORDER BY batch_no, row_id) = 1
),
kept_payments AS (
    SELECT * FROM good_payments
    QUALIFY row_number() OVER (
        PARTITION BY client_id, loan_name, payment_number ORDER BY batch_no, row_id
    ) = 1
),
mart AS (
    SELECT year(payment_date)::INT AS year, client_id, loan_name, loan_amount, region, gender,
        job_type, paid_fact_amount, greatest(paid_amount::BIGINT - paid_fact_amount, 0) AS short_by,
        payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM kept_payments p
    JOIN kept_loans l USING (client_id, loan_name)
    JOIN sound_clients c USING (client_id)
    WHERE c.batch_no <= p.batch_no
    QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY c.batch_no DESC, c.row_id DESC) = 1
),
tiles AS (
    SELECT *, row_number() OVER (PARTITION BY year, panel, label, client_id, loan_name) AS nth
    FROM (
        SELECT *, unnest(['cards', 'debtor', 'region', 'gender', 'job_type']) AS panel,
            unnest(['all', client_id::TEXT, coalesce(region, '(unknown)'), gender, job_type]) AS label
        FROM mart
    )
)
SELECT year, panel, label,
    count(DISTINCT (client_id, loan_name)) AS total_loans,
    count(DISTINCT (client_id, loan_name)) FILTER (status) AS overdue_loans,
    count(DISTINCT client_id) FILTER (status) AS debtor_count,
    (sum(loan_amount) FILTER (nth = 1))::BIGINT AS principal,
    count(*) FILTER (status) AS overdue_count,
    coalesce(sum(paid_fact_amount) FILTER (status), 0)::BIGINT AS overdue_paid,
    sum(short_by)::BIGINT AS shortfall
FROM tiles
GROUP BY ALL
HAVING panel = 'cards' OR overdue_count > 0
