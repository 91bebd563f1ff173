-- The report and the tables' sizes during and after the load of each delivery.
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
moments AS (
    SELECT batch_no, unnest(['during', 'after']) AS moment, batch_no - unnest([1, 0]) AS seen_up_to
    FROM (
        SELECT batch_no FROM borrower_feed
        UNION SELECT batch_no FROM loan_feed
        UNION SELECT batch_no FROM payment_feed
    )
),
sizes AS (
    SELECT *,
        (SELECT count(DISTINCT client_id) FROM sound_clients c WHERE c.batch_no <= seen_up_to)
            AS core_clients,
        (SELECT count(*) FROM kept_payments p WHERE p.batch_no <= seen_up_to) AS mart_rows
    FROM moments
),
mart AS (
    SELECT p.batch_no AS loaded_in, client_id, loan_name, paid_fact_amount,
        date_trunc('month', payment_date)::DATE AS period,
        CASE
            WHEN loan_amount < 50000 THEN 'До 50 000' WHEN loan_amount < 100000 THEN 'До 100 000'
            WHEN loan_amount < 500000 THEN 'До 500 000' ELSE 'От 500 000'
        END AS loan_amount_bucket,
        payment_fact_date > payment_date OR paid_fact_amount < paid_amount AS status
    FROM kept_payments p JOIN kept_loans USING (client_id, loan_name)
)
SELECT batch_no, moment, period, loan_amount_bucket,
    count(DISTINCT (client_id, loan_name)) AS total_loans,
    count(DISTINCT (client_id, loan_name)) FILTER (status) AS total_overdue_loans,
    coalesce(sum(paid_fact_amount) FILTER (status), 0)::BIGINT AS sum_overdue_payments,
    core_clients, mart_rows
FROM sizes JOIN mart ON loaded_in <= seen_up_to
GROUP BY ALL
