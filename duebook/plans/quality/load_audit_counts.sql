-- Every delivered row counted as malformed, orphaned, new or repeated.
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
classed AS (
    SELECT 'borrower_feed' AS feed, batch_no,
        row_id IN (SELECT row_id FROM sound_clients) AS sound,
        row_id IN (SELECT row_id FROM sound_clients) AS good,
        row_id IN (SELECT arg_min(row_id, (batch_no, row_id)) FROM sound_clients GROUP BY client_id)
            AS kept
    FROM borrower_feed
    UNION ALL
    SELECT 'loan_feed', batch_no, row_id IN (SELECT row_id FROM sound_loans),
        row_id IN (SELECT row_id FROM good_loans), row_id IN (SELECT row_id FROM kept_loans)
    FROM loan_feed
    UNION ALL
    SELECT 'payment_feed', batch_no, row_id IN (SELECT row_id FROM sound_payments),
        row_id IN (SELECT row_id FROM good_payments), row_id IN (SELECT row_id FROM kept_payments)
    FROM payment_feed
)
SELECT feed, batch_no, count(*) AS row_count,
    count(*) FILTER (NOT sound) AS malformed_rows,
    count(*) FILTER (sound AND NOT good) AS orphan_rows,
    count(*) FILTER (kept) AS new_rows,
    count(*) FILTER (good AND NOT kept) AS repeat_rows
FROM classed
GROUP BY ALL
